"""Household-level features: member aggregates, and ratios derived from them and from household responses."""

from hearthlens.functions.expressions import (
    nullable_if,
    group_all,
    group_any,
    group_total,
    is_in,
    label_codes,
    row_score,
)
from hearthlens.functions.members import (
    HAS_INFORMAL_SECOND_JOB,
    HEAD_INPUT_COLUMNS,
    IS_HEAD,
    LABOUR_INDICATORS,
)

# Class labels. Poor is the positive class.
POVERTY_LABELS = {1: "Pobre", 0: "No_pobre"}
POVERTY_LABEL_EXPR = label_codes("pobre", POVERTY_LABELS)
IS_LABELLED = "pobre IN (0, 1)"

# Sentinel values for an unknown amount.
UNKNOWN_AMOUNT_CODES = (98, 99)

# Actual rent for renters, imputed rent for all other households.
RAW_HOUSING_COST = nullable_if("p5090 = 3", "p5140", "p5130")
OVERCROWDING = "try_divide(nper, p5010)"

WORK_COUNTS = {
    "num_ocupados": group_total("oc"),
    "num_dependientes": f"{group_total('ina')} + {group_total('des')} + count_if(pet = 0)",
    "num_informal": "count_if(p6430 IN (4, 8))",
    "num_subempleados": "count_if(p7090 = 1 AND p7110 = 1 AND p7120 = 1)",
}

EDUCATION_AND_HEALTH = {
    "max_educ_hogar": "max(p6210)",
    "vulnerabilidad": group_all(f"p6090 = 2 OR {is_in('p6100', (3, 9))}"),
}

ANY_MEMBER_FLAGS = {
    "recibe_primas": group_any("1 IN (p6545, p6580)"),
    "recibe_subsidios": group_any("1 IN (p6585s1, p6585s2, p6585s3, p6585s4)"),
    "ing_nomonet": group_any("1 IN (p6590, p6600, p6620)"),
    "recibe_remesas": group_any("1 IN (p7510s1, p7510s2, p7510s3)"),
    "des_duradero": group_any("p7310 = 2 AND (p7350 IS NULL OR p7350 IN (6, 7, 8))"),
    "segunda_informal": group_any(HAS_INFORMAL_SECOND_JOB),
}

# Only household heads contribute to the labour vulnerability score.
HEAD_TOTALS = {
    "heads": f"count_if({IS_HEAD})",
    "vulnerabilidad_laboral": group_total(
        f"IF({IS_HEAD}, {row_score(LABOUR_INDICATORS.values())}, 0)"
    ),
}

# Take the responses of the household head with the lowest member number.
FIRST_HEAD_AGGS = {
    column: f"min_by({column}, IF({IS_HEAD}, orden, NULL))"
    for column in HEAD_INPUT_COLUMNS
}


def per_worker(count_col: str) -> str:
    """Divide a member count by the number of employed members, returning null if there are none."""
    return f"IF(num_ocupados > 0, {count_col} / num_ocupados, NULL)"


RAW_DEPENDENCY = per_worker("num_dependientes")
RAW_INFORMAL_SHARE = per_worker("num_informal")

# Households with no employed members are treated as fully informal and fully underemployed.
WORK_SHARES = {
    "prop_informal": f"coalesce({RAW_INFORMAL_SHARE}, 1D)",
    "int_subempleo": f"coalesce({per_worker('num_subempleados')}, 1D)",
}
