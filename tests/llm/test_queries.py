"""Integration tests for the built-in queries and the pipeline on the sample tables."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hearthlens.llm import queries, queries_sql
from hearthlens.llm.entities import find_mentions
from tests.compare import assert_matches_sql
from tests.llm.corpora import ascii_lower, split_words


def read_column_by_id(data_dir, table, column):
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column], strict=True))


def test_exact_duplicates_match_reference_sql(spark, medium_dir):
    result_df = queries.exact_duplicate_documents(spark, medium_dir)
    assert_matches_sql(result_df, queries_sql.EXACT_DUPLICATE_GROUPS, medium_dir)


def test_personal_data_report_lists_mentions_before_terms(spark, medium_dir):
    texts = read_column_by_id(medium_dir, "documents", "text")
    rows = queries.personal_data_report(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert any(row.spans for row in rows)
    for row in rows:
        mentions = find_mentions(texts[row.doc_id])
        mention_spans, kind_counts = ",".join(
            f"{m.kind}:{m.start}:{m.end}" for m in mentions
        ), Counter(m.kind for m in mentions)
        assert row[1:5] == tuple(
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == hashlib.sha256(mention_spans.encode()).hexdigest()
        assert re.fullmatch(rf"{mention_spans}(,term:\d+:\d+)*", row.spans)


def test_license_report_counts_every_exact_phrase(spark, medium_dir):
    texts = read_column_by_id(medium_dir, "documents", "text")
    rows = queries.license_report(spark, medium_dir).collect()
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(texts[row.doc_id])
        )
        matches = {
            n: label
            for label, p in phrases.items()
            for n in range(len(words))
            if words[n : n + len(p)] == p
        }
        labels = sorted(set(matches.values()))
        assert row[1:5] == (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row.base_labels == ",".join(labels) and set(labels) <= set(
            row.labels.split(",")
        )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 3, 1),
    ],
)
def test_classifiers_meet_held_out_accuracy_threshold(
    spark, medium_dir, query, label, folds, fold
):
    labels = read_column_by_id(medium_dir, "labels", label)
    rows = query(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_source_targets_follow_weights_capped_at_three_times_source_size(
    spark, medium_dir
):
    texts, sources = (
        read_column_by_id(medium_dir, "documents", name) for name in ("text", "source")
    )
    sizes = Counter()
    for doc_id, text in texts.items():
        sizes[sources[doc_id]] += len(split_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    low, high = 0, sizes.total()
    for _ in range(80):
        targets = {
            source: min(weight * (low + high) / 2, 3 * sizes[source])
            for source, weight in weights.items()
        }
        low, high = (
            ((low + high) / 2, high)
            if sum(targets.values()) < sizes.total()
            else (low, (low + high) / 2)
        )
    for row in queries.source_mix(spark, medium_dir).collect():
        source = sources[row.doc_id]
        assert row[1:4] == pytest.approx(
            (len(split_words(texts[row.doc_id])), sizes[source], targets[source])
        )


def test_language_model_trains_on_six_of_seven_folds(spark, small_dir):
    token_counts = {
        doc_id: len(split_words(text)) + 1
        for doc_id, text in read_column_by_id(small_dir, "documents", "text").items()
    }
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in token_counts
    }
    train_tokens = sum(
        count for doc_id, count in token_counts.items() if not held_out[doc_id]
    )
    scores_df = queries.language_model_scores(spark, small_dir).select(
        "doc_id", "held_out", "n_tokens", "train_tokens"
    )
    assert set(map(tuple, scores_df.collect())) == {
        (doc_id, held_out[doc_id], count, train_tokens)
        for doc_id, count in token_counts.items()
    }


@pytest.fixture(scope="module")
def resumed(spark, medium_dir, tmp_path_factory):
    """Fail the mixing stage's write once, rerun the pipeline, and return the output directory, packed pieces and stages started."""
    output_dir = tmp_path_factory.mktemp("pipeline")
    started_stages = []

    def run_instrumented_stage(name, stage, *args):
        started_stages.append(name)
        should_fail = name == "mixing" and started_stages.count(name) == 1
        return (
            args[1].selectExpr("string(raise_error('made-up failure'))")
            if should_fail
            else stage(*args)
        )

    with pytest.MonkeyPatch.context() as patch:
        stages = [
            (name, partial(run_instrumented_stage, name, stage))
            for name, stage in corpus_pipeline.STAGES
        ]
        patch.setattr(corpus_pipeline, "STAGES", stages)
        with pytest.raises(Exception, match="made-up failure"):
            corpus_pipeline.run(spark, medium_dir, str(output_dir))
        return (
            output_dir,
            corpus_pipeline.run(spark, medium_dir, str(output_dir)).collect(),
            started_stages,
        )


def test_pipeline_resumes_from_failed_stage_and_rejects_different_inputs(
    spark, small_dir, resumed
):
    output_dir, _, started_stages = resumed
    assert started_stages == [
        "toxicity",
        "exact_dedup",
        "near_dedup",
        "mixing",
        "mixing",
        "packing",
    ]
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, small_dir, str(output_dir))


def test_pipeline_writes_token_ids_of_assembled_sequences(medium_dir, resumed):
    output_dir, pieces, _ = resumed
    texts = read_column_by_id(medium_dir, "documents", "text")
    sequences = defaultdict(bytes)
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = [*tokenizer.encode(texts[piece.doc_id], add_special_tokens=False).ids, 0][
            piece.start :
        ][:2048]
        assert piece.ids_crc32 == zlib.crc32(encoded := np.array(ids, "<u4").tobytes())
        sequences[piece.sequence_id] += encoded
    written = pq.read_table(output_dir / "sequences").to_pydict()
    assert dict(zip(written["sequence_id"], written["ids"], strict=True)) == sequences


def test_every_pipeline_stage_is_applied(spark, medium_dir, resumed):
    output_dir, packed, _ = resumed
    raw = pq.read_table(f"{medium_dir}/documents.parquet")
    stage_outputs = [
        pq.read_table(max(output_dir.glob(f"{name}*")))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    unfiltered, non_toxic, exact_deduped, near_deduped, mixed = (
        Counter(t["doc_id"].to_pylist()) for t in (raw, *stage_outputs)
    )
    assert all(output.column_names == raw.column_names for output in stage_outputs)
    assert (
        unfiltered > non_toxic > exact_deduped > near_deduped
        and near_deduped.keys() > mixed.keys()
    )
    assert len(set(stage_outputs[1]["text"].to_pylist())) == len(exact_deduped)
    copies_df = queries.mix_by_words(
        spark.read.parquet(str(output_dir / "near_dedup"))
    ).where("copies > 0")
    assert (
        mixed == dict(copies_df.select("doc_id", "copies").collect())
        and 1 < max(mixed.values()) <= 3
    )
    assert Counter(row.doc_id for row in packed if row.piece == 0) == mixed
