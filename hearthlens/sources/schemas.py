"""Declared schemas of the survey tables, as ordered mappings of column name to Spark SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Composite join key between persons and households. All six columns are compared with null-safe equality.
HOUSEHOLD_KEYS = ("id", "clase", "dominio", "fex_c", "fex_dpto", "depto")
MEMBER_KEYS = ("id", "orden")
LABEL = "pobre"

HOUSEHOLDS = {
    "id": "string",
    "clase": "int",
    "dominio": "string",
    "p5000": "int",
    "p5010": "int",
    "p5090": "int",
    "p5100": "double",
    "p5130": "double",
    "p5140": "double",
    "nper": "int",
    "npersug": "int",
    "li": "double",
    "lp": "double",
    "fex_c": "double",
    "depto": "string",
    "fex_dpto": "double",
}

# Person-level answer columns, in questionnaire order.
ANSWER_COLUMNS = tuple("""
    p6020 p6040 p6050 p6090 p6100 p6210 p6210s1 p6240 oficio p6426 p6430 p6510 p6545 p6580
    p6585s1 p6585s2 p6585s3 p6585s4 p6590 p6600 p6610 p6620 p6630s1 p6630s2 p6630s3 p6630s4 p6630s6
    p6800 p6870 p6920 p7040 p7045 p7050 p7090 p7110 p7120 p7150 p7160 p7310 p7350 p7422 p7472
    p7495 p7500s2 p7500s3 p7505 p7510s1 p7510s2 p7510s3 p7510s5 p7510s6 p7510s7 pet oc des ina
    """.split())

PERSONS = {
    "id": "string",
    "orden": "int",
    "clase": "int",
    "dominio": "string",
    **dict.fromkeys(ANSWER_COLUMNS, "int"),
    "fex_c": "double",
    "depto": "string",
    "fex_dpto": "double",
}

CSV_LINES = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

TABLES: dict[str, Schema] = {
    "train_households": HOUSEHOLDS
    | {"ingreso_hogar": "double", LABEL: "int", "nota": "string"},
    "train_persons": PERSONS | {"ingreso_persona": "double"},
    "test_households": HOUSEHOLDS,
    "test_persons": PERSONS,
    "household_csv": CSV_LINES,
    "person_csv": CSV_LINES,
    "person_revisions": {
        "revision_id": "bigint",
        "change_kind": "string",
        "revised_at": "timestamp",
        "received_at": "timestamp",
        **PERSONS,
    },
    "holdout_scores": {
        "id": "string",
        "run_id": "bigint",
        "fold": "int",
        "dominio": "string",
        LABEL: "int",
        "score": "double",
    },
    "model_runs": {
        "run_id": "bigint",
        "model_family": "string",
        "grid_pos": "int",
        "params": "string",
    },
    "codebook": {"question": "string", "code": "int", "meaning": "string"},
}

# Free-text columns, which may contain line breaks.
FREE_TEXT_COLUMNS = frozenset({"nota"})


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string accepted by Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
