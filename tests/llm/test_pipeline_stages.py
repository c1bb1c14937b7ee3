"""Test each pipeline stage in isolation on edge-case and empty inputs. The documents are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from hearthlens.llm.queries import SEQUENCE_TOKENS, read_corpus_table, toxicity_model
from hearthlens.workspace import create_small_df
from tests.llm.corpora import generate_text, add_conflicting_columns

SHORT, OTHER, LONG = (
    generate_text(random.Random(num_words), num_words)
    for num_words in (200, 201, 60_000)
)
EDGE_CASE_ROWS = [
    (1, SHORT, "en", "web"),
    (1, SHORT, "en", "web"),
    (2, SHORT.replace(" ", "\t "), "en", "web"),
    (3, f"{SHORT} ending", None, "books"),
    (4, None, None, None),
    (5, "", "en", "web"),
    (6, LONG, "en", None),
    (None, OTHER, "en", "books"),
]


def table(spark, rows):
    return add_conflicting_columns(
        create_small_df(
            spark, rows, "doc_id long, text string, lang string, source string"
        ).repartition(3)
    )


def collect_retained_rows(stage, spark, rows, data_dir=""):
    docs_df = table(spark, rows)
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    return Counter(row[:4] for row in result_df.collect())


@pytest.fixture(scope="module")
def network(spark, medium_dir):
    return toxicity_model(spark, medium_dir)


@pytest.fixture(autouse=True)
def train_once(monkeypatch, request):
    monkeypatch.setattr(
        corpus_pipeline, "toxicity_model", lambda *_: request.getfixturevalue("network")
    )


def test_toxic_rows_are_dropped_by_text_regardless_of_id(spark, medium_dir, network):
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    scored_df = docs_df.join(network.score(docs_df), "doc_id").where(
        "passage IS NOT NULL"
    )
    clean, toxic = scored_df.selectExpr(
        "min_by(text, score)", "max_by(text, score)"
    ).first()
    clean_rows = [
        (1, clean),
        (1, clean),
        (2, clean),
        (None, clean),
        (3, None),
        (4, ""),
        (5, f"{clean} " * 50),
    ]
    clean_rows, toxic_rows = (
        [(*row, None, None) for row in rows]
        for rows in (clean_rows, [(2, toxic), (None, toxic)] * 2)
    )
    assert collect_retained_rows(
        corpus_pipeline.drop_toxic, spark, clean_rows + toxic_rows, medium_dir
    ) == Counter(clean_rows)


def test_exact_dedup_keeps_one_row_per_group(spark):
    assert collect_retained_rows(
        corpus_pipeline.drop_exact_duplicates, spark, EDGE_CASE_ROWS
    ) == {EDGE_CASE_ROWS[n]: 1 for n in (0, 3, 4, 6)}


def test_near_dedup_keeps_one_row_per_group_despite_duplicate_rows(spark):
    assert collect_retained_rows(
        corpus_pipeline.drop_near_duplicates, spark, EDGE_CASE_ROWS
    ) == {EDGE_CASE_ROWS[n]: 1 for n in (0, 4, 5, 6)}


def test_mixing_upsamples_small_sources_to_cap_and_treats_null_as_source(spark):
    copies = {0: 6, 2: 3, 3: 3, 6: 1}
    assert collect_retained_rows(
        corpus_pipeline.mix_to_weights, spark, EDGE_CASE_ROWS
    ) == {EDGE_CASE_ROWS[n]: copies[n] for n in copies}


def test_every_row_is_packed_without_gaps(spark):
    pieces = (
        corpus_pipeline.pack_sequences(spark, table(spark, EDGE_CASE_ROWS), "")
        .orderBy("offset")
        .collect()
    )
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert [piece.length for piece in pieces if piece.doc_id in (4, 5)] == [1, 1]
    sequence_lengths = Counter()
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == SEQUENCE_TOKENS


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_stage_output_round_trips_through_parquet(
    spark, medium_dir, tmp_path, name, stage
):
    stage(spark, table(spark, []), medium_dir).write.parquet(str(tmp_path / name))
    assert spark.read.parquet(str(tmp_path / name)).collect() == []
