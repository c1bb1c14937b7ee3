"""Tests for feature preparation, using four synthetic households with hand-computed expected values."""

import pytest

from hearthlens.operators import joins
from hearthlens.operators.levels import learn_levels, collect_levels
from hearthlens.plans.features import (
    CATEGORIES,
    FEATURE_COLUMNS,
    CleaningStatistics,
    household_features,
    recode_members,
)
from hearthlens.plans.preparation import build_feature_table, prepare_train_features
from hearthlens.plans.preparation_sql import TRAIN_FEATURES
from hearthlens.sources.feature_store import load_features, save_features
from hearthlens.sources.schemas import HOUSEHOLDS, PERSONS
from hearthlens.sources.tables import Survey
from tests.builders import table
from tests.compare import assert_matches_sql, assert_same_rows

_ = None
HOUSEHOLD_COLUMNS = "id clase p5010 p5090 p5130 p5140 nper".split()
HOUSEHOLD_ROWS = [
    ("A", 1, 2, 3, _, 400.0, 3),
    ("B", 2, 1, 5, 98.0, _, 1),
    ("C", 2, 1, 5, 900.0, _, 2),
    ("D", 1, 1, 1, 600.0, _, 1),
]
PERSON_COLUMNS = "id clase orden p6050 p6040 p6090 p6100 p6210 p6240 p6430 p6920 p7090 pet oc des ina".split()
PERSON_ROWS = [
    ("A", 1, 1, 1, 40, 1, 3, 3, 1, 4, 2, 1, 1, 1, _, _),
    ("A", 1, 2, 2, 38, 1, 1, 6, 4, _, _, _, 1, _, _, 1),
    ("A", 1, 3, 3, 2, _, _, _, _, _, _, _, _, _, _, _),
    ("B", 2, 1, 1, 65, 2, _, 9, 6, _, _, _, 1, _, _, 1),
    ("C", 2, 1, 1, 24, 1, 3, 5, 2, _, _, _, 1, _, 1, _),
    ("C", 2, 2, 3, 5, _, _, 2, _, _, _, _, _, _, _, _),
    ("D", 1, 1, 1, 18, 9, _, 5, 1, 1, 1, 2, 1, 1, _, _),
]
EXPECTED_FEATURES = {
    "edad_jefe": ["24-65", "65+", "24-65", "18-24"],
    "hacinamiento": [1.5, 1, 2, 1],
    "costo_vivienda": [400, 116.12, 900, 600],
    "num_ocupados": [1, 0, 0, 1],
    "num_dependientes": [1, 1, 1, 0],
    "tasa_dependencia": [1, 1, 1, 0],
    "median_education": [4.5, 9, 3.5, 5],
    "vulnerabilidad": [0, 1, 1, 0],
    "prop_informal": [1, 1, 1, 0],
    "int_subempleo": [0, 1, 1, 0],
    "rural": [0, _, 1, 0],
    "ocupacion_informal": [1, _, 0, 0],
    "no_cotiza_pension": [1, _, _, 0],
    "vulnerabilidad_laboral": [4, 0, 1, 0],
}


def _make_survey(spark, household_rows=HOUSEHOLD_ROWS, person_rows=PERSON_ROWS):
    return Survey(
        table(
            spark,
            HOUSEHOLDS | {"pobre": "int"},
            [dict(zip(HOUSEHOLD_COLUMNS, row)) for row in household_rows],
        ),
        table(spark, PERSONS, [dict(zip(PERSON_COLUMNS, row)) for row in person_rows]),
    )


@pytest.fixture(scope="module")
def features(spark):
    return (
        household_features(_make_survey(spark))
        .head_rows.toArrow()
        .sort_by("id")
        .to_pydict()
    )


@pytest.mark.parametrize("name", EXPECTED_FEATURES)
def test_feature_matches_expected_values(features, name):
    assert features[name] == pytest.approx(EXPECTED_FEATURES[name])


def test_feature_table_has_declared_columns(features):
    assert tuple(features) == FEATURE_COLUMNS


def test_recoding_options_and_cleaning_statistics_can_be_overridden(spark):
    survey = recode_members(
        _make_survey(spark), children_depend=True, unknown_education=[9]
    )
    columns = [
        "id",
        "num_dependientes",
        "max_educ_hogar",
        "costo_vivienda",
        "tasa_dependencia",
    ]
    features_df = household_features(
        survey, columns, CleaningStatistics(50.0, 300.0, 700.0, 8.0)
    ).head_rows
    expected = [
        ("A", 2, 6, 400, 2),
        ("B", 1, _, 300, 8),
        ("C", 2, 5, 700, 8),
        ("D", 0, 5, 600, 0),
    ]
    assert sorted(features_df.collect()) == expected


def test_feature_store_round_trips_and_deduplicates_to_first_head(spark, tmp_path):
    earlier_head = ("A", 1, 0, 1, 70)
    duplicate_head = PERSON_ROWS[3]
    rows_without_c_head = [row for row in PERSON_ROWS if row[:4] != ("C", 2, 1, 1)]
    feature_table = build_feature_table(
        household_features(
            _make_survey(
                spark, person_rows=[*rows_without_c_head, earlier_head, duplicate_head]
            )
        )
    )
    save_features(
        feature_table._replace(features=feature_table.features.limit(1)), str(tmp_path)
    )
    save_features(feature_table, str(tmp_path))
    loaded_table = load_features(spark, str(tmp_path))
    for loaded_df, original_df in zip(loaded_table, feature_table):
        assert_same_rows(loaded_df.toArrow(), original_df.toArrow())
    assert sorted(row.id for row in loaded_table.features.collect()) == [
        "A",
        "A",
        "B",
        "B",
        "D",
    ]
    deduplicated_df = loaded_table.one_per_household().select("id", "edad_jefe")
    assert sorted(deduplicated_df.collect()) == [
        ("A", "65+"),
        ("B", "65+"),
        ("D", "18-24"),
    ]


def test_features_match_sql_when_households_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    for setting, value in {
        "MAX_BROADCAST_ROWS": 0,
        "HOT_KEY_ROWS": 100,
        "HOT_KEY_SAMPLE": 0.5,
    }.items():
        monkeypatch.setattr(joins, setting, value)
    assert_matches_sql(
        prepare_train_features(spark, awkward_dir), TRAIN_FEATURES, awkward_dir
    )


def test_merged_level_sorts_by_min_value_and_unmapped_values_are_preserved(spark):
    sizes_df = table(
        spark, {"nper": "int"}, [{"nper": size} for size in (30, 28, 23, 10, 2, None)]
    )
    levels = learn_levels(
        sizes_df, [category for category in CATEGORIES if category.name == "nper"]
    )
    assert collect_levels(levels, ["nper"]) == {
        "nper": ["2", "10", "23", "mas_de_16", "30"]
    }
