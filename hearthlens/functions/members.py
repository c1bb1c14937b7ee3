"""Person-level features: age band, health insurance scheme, informal employment and labour vulnerability."""

from hearthlens.functions.expressions import (
    bucketize,
    flag,
    is_in,
    label_codes,
    nullable_flag,
)

IS_HEAD = "p6050 = 1"
IS_SUBSIDISED = "p6100 = 3"
HAS_INFORMAL_SECOND_JOB = "(p7040 = 1 AND p7050 IN (6, 7, 8))"

# Age bands in ascending order. The bucket edges are the lower bounds of all bands but the first.
AGE_BANDS = ("0-12", "12-18", "18-24", "24-65", "65+")
AGE_GROUP = bucketize("p6040", (12, 18, 24, 65), AGE_BANDS)

# Labels for the education codes.
EDUCATION_NAMES = {
    1: "None",
    2: "Preschool",
    3: "Primary",
    4: "Secondary",
    5: "High School",
    6: "Higher/University",
    9: "Unknown/Not Reported",
}
EDUCATION = label_codes("p6210", EDUCATION_NAMES)
EMPLOYMENT_STATUS = label_codes("oc", {1: "Occupied", 0: "", None: "Not Occupied"})

# The job types that count as informal intentionally differ between features.
MEMBER_FLAGS = {
    "regimen_subsidiado": flag(IS_SUBSIDISED),
    "informal": flag(f"{IS_SUBSIDISED} AND p6430 IN (4, 5, 6, 8)"),
    "empleo_precario_jefe": flag(
        f"{IS_HEAD} AND (p6590 = 1 OR p6600 = 1 OR {HAS_INFORMAL_SECOND_JOB})"
    ),
    "rural": nullable_flag(f"clase = 2 AND p5090 > 4 AND {IS_SUBSIDISED}"),
}

_LABOUR_RISKS = {
    "condicion_laboral_fragil": is_in("p6240", (2, 4, 5)),
    "bajo_nivel_educativo": "p6210 < 5",
    "ocupacion_informal": is_in("p6430", (3, 4, 6, 7)),
    "no_cotiza_pension": "p6920 = 2",
    "subempleado": "p7090 = 1",
}

# Labour vulnerability indicators, which are null outside ages 18 to 64.
LABOUR_INDICATORS = {
    name: f"IF(p6040 >= 18 AND p6040 < 65, {nullable_flag(condition)}, NULL)"
    for name, condition in _LABOUR_RISKS.items()
}

# Household head features and the input columns they depend on.
HEAD_FEATURES = {
    "sexo_jefe": "p6020",
    "edad_jefe": AGE_GROUP,
    "educ_jefe": "p6210",
    "actividad_jefe": "p6240",
    **MEMBER_FLAGS,
    **LABOUR_INDICATORS,
}
HEAD_INPUT_COLUMNS = tuple(
    "p6020 p6040 p6050 p6100 p6210 p6240 p6430 p6590 p6600 p6920 p7040 p7050 p7090".split()
)
