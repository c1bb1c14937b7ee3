"""Check reports and audits against hand-calculated results on a small synthetic survey."""

from collections import Counter

import pytest

from hearthlens.plans import exploration, quality, reports
from hearthlens.sources.schemas import HOUSEHOLDS, PERSONS, TABLES
from hearthlens.sources.tables import SPLITS, Survey
from tests.builders import table

# Joining households to persons yields six rows: three for a, two for b, and one for c, which has no members.
HOUSEHOLD_ROWS = [
    {"id": "a", "p5090": 2, "p5100": 300.0, "p5130": 200.0, "nper": 3, "pobre": 1},
    {"id": "b", "p5090": 3, "p5140": 100.0, "nper": 1, "pobre": 0},
    {"id": "c", "p5090": 2, "p5100": 100.0, "p5130": 1000.0, "nper": 1, "pobre": 0},
]
PERSON_ROWS = [
    {
        "id": "a",
        "orden": 1,
        "p6050": 1,
        "p6040": 40,
        "p6090": 1,
        "p6100": 3,
        "p6210": 3,
        "p6430": 4,
        "oc": 1,
    },
    {
        "id": "a",
        "orden": 2,
        "p6050": 2,
        "p6040": 30,
        "p6090": 1,
        "p6100": 3,
        "p6210": 5,
        "p6430": 1,
        "oc": 1,
    },
    {"id": "a", "orden": 3, "p6050": 3, "p6040": 5},
    {
        "id": "b",
        "orden": 1,
        "p6050": 1,
        "p6040": 65,
        "p6090": 1,
        "p6100": 1,
        "p6210": 3,
    },
    {
        "id": "b",
        "orden": 2,
        "p6050": 2,
        "p6040": 24,
        "p6090": 1,
        "p6100": 1,
        "p6210": 3,
        "p6430": 4,
        "oc": 1,
    },
]
CODEBOOK_ROWS = [
    {"question": "p6430", "code": 1},
    {"question": "p5090", "code": 2},
    {"question": "p5090", "code": 3},
]

AGE_GROUPS_WITHOUT_JOBS = ("0-12", "65+", None)

EXPECTED_RESULTS = {
    exploration.housing_answers_by_tenure: [(2, 4, 0, 4, 4), (3, 0, 2, 0, 2)],
    exploration.mortgage_vs_imputed_rent: [("Amortización", 3), ("Imputed Rent", 1)],
    exploration.missing_job_type_by_age: [
        ("24-65", 0, 3, 0),
        *((age_group, 1, 3, 33.33) for age_group in AGE_GROUPS_WITHOUT_JOBS),
    ],
    exploration.education_by_employment: [
        (3, 1, "Primary", "Occupied", 2, 40),
        (5, 1, "High School", "Occupied", 1, 20),
        (3, None, "Primary", "Not Occupied", 1, 20),
        (None, None, None, "Not Occupied", 1, 20),
    ],
    # The costs are 100, 100, 200, 200, 200 and 1000, so the outlier fences are 12.5 and 312.5.
    exploration.housing_cost_box_stats: [
        (split, 6, 100, 125, 200, 200, 960, 100, 200, 1) for split in SPLITS
    ],
    exploration.poverty_crosstabs: [
        (feature, *cell)
        for feature, a, b in (
            ("vulnerabilidad", "1", "0"),
            ("informal", "1", "0"),
            ("max_educ_hogar", "5", "3"),
        )
        for cell in (
            ("Pobre", a, 1, 1),
            ("Pobre", b, 0, 0),
            ("No_pobre", a, 0, 0),
            ("No_pobre", b, 1, 1),
        )
    ],
    reports.job_type_report: [("24-65", 1, 1, 3, 33.33), ("24-65", 4, 2, 3, 66.67)],
    reports.missing_job_type_report: [
        *(("24-65", job_type, 0, 3, 0) for job_type in (1, 4)),
        *((age_group, None, 1, 3, 0.33) for age_group in AGE_GROUPS_WITHOUT_JOBS),
    ],
    quality.codebook_violations: [
        (f"{split}_persons", "p6430", 4, 2, 2, "a") for split in SPLITS
    ],
    quality.survey_integrity_audit: [
        (split, *issue)
        for split in SPLITS
        for issue in (("b", "nper_mismatch", 2), ("c", "no_members", 0))
    ],
}


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    rows_by_table = {"codebook": CODEBOOK_ROWS}
    for split in SPLITS:
        rows_by_table |= {
            f"{split}_households": HOUSEHOLD_ROWS,
            f"{split}_persons": PERSON_ROWS,
        }
    for name, rows in rows_by_table.items():
        table(spark, TABLES[name], rows).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def assert_rows(result_df, expected):
    rounded = (
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in result_df.collect()
    )
    assert Counter(rounded) == Counter(expected)


@pytest.mark.parametrize("job", EXPECTED_RESULTS, ids=lambda job: job.__name__)
def test_job_matches_hand_calculated_results(spark, worked_dir, job):
    assert_rows(job(spark, worked_dir), EXPECTED_RESULTS[job])


def test_histogram_of_five_values_has_four_bins_including_empty_bins(spark, worked_dir):
    bins_df = exploration.feature_histograms(spark, worked_dir).where(
        "feature = 'median_education'"
    )
    expected = [(1, 3, 3.25, 2), (2, 3.25, 3.5, 0), (3, 3.5, 3.75, 0), (4, 3.75, 4, 3)]
    assert_rows(bins_df.select("bin", "lower_edge", "upper_edge", "n"), expected)


def test_audit_detects_orphaned_and_duplicate_persons(spark):
    person_rows = [
        {"id": "headless", "orden": 1, "p6050": 2},
        {"id": "headless", "orden": 2, "p6050": 1, "dominio": "elsewhere"},
        *(
            {"id": "twice", "orden": person_number, "p6050": 1}
            for person_number in (1, 2, 2, 2)
        ),
        {"id": "homeless", "orden": 1, "p6050": 1},
    ]
    survey = Survey(
        table(spark, HOUSEHOLDS, [{"id": "headless"}, {"id": "twice"}]),
        table(spark, PERSONS, person_rows),
    )
    expected = [
        ("headless", "no_head", 1),
        ("headless", "key_mismatch", 1),
        ("twice", "several_heads", 2),
        ("twice", "repeated_person", 2),
        ("homeless", "unknown_household", 1),
    ]
    assert_rows(quality.integrity_issues(survey), expected)
