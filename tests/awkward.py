"""Generate a copy of a survey with edge cases. All changes, including the corrupt CSV lines, are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from hearthlens.sources.schemas import ANSWER_COLUMNS, TABLES

_TRAILING_CSV_FIELDS = "3,2,1,NA,2e5,,4,4,1.5,2.5,10.25,03,11.5"
EDGE_CASE_HOUSEHOLD_LINES = [
    f'a1,1,"A, ""B"" ",{_TRAILING_CSV_FIELDS}',
    f' a2 ,\t+1\t, "NA" ,{_TRAILING_CSV_FIELDS}',
    f"a3,1,na,{_TRAILING_CSV_FIELDS},",
    f'a4,1,B"C,{_TRAILING_CSV_FIELDS}',
    f'a5,1,"B"C,{_TRAILING_CSV_FIELDS}',
    f"a6,2147483648,B,{_TRAILING_CSV_FIELDS}",
    f"a7,1.0,B,{_TRAILING_CSV_FIELDS}",
    f'a8," 1",B,{_TRAILING_CSV_FIELDS}',
    f"a9,\N{ARABIC-INDIC DIGIT ONE},B,{_TRAILING_CSV_FIELDS}",
    f'"",1,B,{_TRAILING_CSV_FIELDS}',
    f"NA,x,B,{_TRAILING_CSV_FIELDS}",
    *(
        f"b1,-2147483648,B,{_TRAILING_CSV_FIELDS.replace('2e5', amount)}"
        for amount in ("1e999", "NaN", "Inf", "1d", ".5", "5.", ".")
    ),
    " ",
    '""' * 20_000,
    "," * 15,
]


def _inject_missing_values(
    rows: list[dict],
    columns: list[str],
    rate: float,
    values: list,
    rng: np.random.Generator,
) -> None:
    for row in rows:
        for column in columns:
            if rng.random() < rate:
                row[column] = values[rng.integers(len(values))]


def _make_edge_case_persons(rows: list[dict], rng: np.random.Generator) -> list[dict]:
    members = list({(row["id"], row["orden"]): row for row in rows}.values())
    _inject_missing_values(
        members, list(ANSWER_COLUMNS), 0.03, [None, None, None, 0, 1], rng
    )
    head = next(row for row in members if row["p6050"] == 1)
    hot_key_rows = [
        head | {name: row[name] for name in ANSWER_COLUMNS} | {"orden": 100 + i}
        for i, row in enumerate(members[::4])
    ]
    all_rows = members + members[::25] + hot_key_rows + [head] * len(hot_key_rows)
    return [all_rows[index] for index in rng.permutation(len(all_rows))]


def _make_edge_case_scores(rows: list[dict], rng: np.random.Generator) -> list[dict]:
    rows = list({(row["id"], row["run_id"]): row for row in rows}.values())
    _inject_missing_values(
        rows,
        ["score"],
        0.1,
        [None, float("nan"), -0.1, 1.5, 0.5, 0.3, 33 / 99, 0.0, 1.0],
        rng,
    )
    _inject_missing_values(rows, ["pobre"], 0.03, [None, 2], rng)
    single_class_rows = [
        rows[0] | {"id": f"c{i}", "run_id": label, "pobre": label, "score": i / 9}
        for label in (0, 1)
        for i in range(9)
    ]
    return rows + rows[::10] + single_class_rows


def write_edge_case_survey(source_dir: str, output_dir: Path) -> None:
    """Copy the tables, adding nulls, NaNs, unexpected codes and skew (a third of the persons in one household)."""
    rng = np.random.default_rng(7)
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name.endswith("_households"):
            _inject_missing_values(
                rows,
                ["p5000", "p5010", "p5090", "nper"],
                0.03,
                [None, None, 0, 9, 17, 28, 43],
                rng,
            )
            _inject_missing_values(
                rows,
                ["p5100", "p5130", "p5140"],
                0.08,
                [None, float("nan"), 98.0, 99.0],
                rng,
            )
            _inject_missing_values(rows, ["pobre"], 0.03, [None, 2], rng)
        elif name.endswith("_persons"):
            rows = _make_edge_case_persons(rows, rng)
        elif name == "holdout_scores":
            rows = _make_edge_case_scores(rows, rng)
        elif name == "household_csv":
            numbered_lines = enumerate(EDGE_CASE_HOUSEHOLD_LINES, 2)
            rows += [
                {"line_id": i, "file_name": "odd.csv", "line_no": i, "line_text": text}
                for i, text in numbered_lines
            ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
