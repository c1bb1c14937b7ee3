"""Test tokenization against the reference tokenizer, and packing via a round trip and against best-fit decreasing."""

import bisect
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hearthlens.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    min_sequences_needed,
)
from hearthlens.llm.tokens import Encoder, token_pieces
from hearthlens.workspace import create_small_df
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)


def tokenizer_path(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_gapless_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in map(sorted, sequences.values()):
        *offsets, end = accumulate((length for _, length in pieces), initial=0)
        assert [offset for offset, _ in pieces] == offsets and end <= capacity
    return len(sequences)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_across_cache_hits_and_evictions(name, by_word):
    rng = random.Random(0)
    fragments = [*" \t\n\x0b\x1c\x00  ́ΣİJé😀'.7", "'s", "word", "<|endoftext|>", "  "]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str(), max_remembered_ids=3000)
    assert encoder.by_word == by_word
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(40)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert counts.tolist() == [len(doc_tokens) for doc_tokens in expected]
        assert ids.tolist() == [
            token for doc_tokens in expected for token in doc_tokens
        ]


def test_packed_sequences_round_trip_all_token_ids(spark):
    rng = random.Random(1)
    texts = [
        *(generate_text(rng, rng.randrange(60)) for _ in range(60)),
        generate_text(rng, 20_000),
        "a " * 63,
        "a " * 64,
        None,
        "",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    packed_df = pack_best_fit(
        token_pieces(create_documents_df(spark, rows), tokenizer_path(), 64, 0),
        64,
        ["doc_id", "piece"],
    )
    tokenizer, expected = Tokenizer.from_file(tokenizer_path()), []
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        expected += [
            (doc_id, ids[start : start + 64], start, start // 64)
            for start in range(0, len(ids), 64)
        ]
    pieces = packed_df.collect()
    sequences = assemble_sequences(packed_df).collect()
    assert count_gapless_sequences(pieces, 64) == len(sequences)
    actual = [
        (piece.doc_id, tuple(np.frombuffer(piece.ids, "<u4")), piece.start, piece.piece)
        for piece in pieces
    ]
    assert Counter(actual) == Counter(expected)
    unpacked = Counter(
        (doc_id, tuple(np.frombuffer(sequence.ids, "<u4")[start:end]))
        for sequence in sequences
        for doc_id, (start, end) in zip(
            sequence.doc_ids, pairwise([*sequence.offsets, None]), strict=True
        )
    )
    assert unpacked == Counter(piece[:2] for piece in expected)


def test_sequence_count_is_within_one_percent_of_best_fit_decreasing(spark):
    rng = random.Random(2)
    lengths = (
        [int(rng.lognormvariate(6, 1)) % 2048 + 1 for _ in range(4000)]
        + [400] * 2000
        + [1] * 500
    )
    rows = [*enumerate(lengths), (-1, None), (-2, 0), (-3, 2049)]
    pieces_df = add_conflicting_columns(
        create_small_df(spark, rows, "id long, length int")
    ).selectExpr("*", "'old' offset", "1 size")
    packed = pack_best_fit(pieces_df.repartition(5), 2048, ["id"]).collect()
    assert Counter((row.id, row.length) for row in packed) == Counter(rows)
    assert all((row.sequence_id is None) == (row.id < 0) for row in packed)
    num_sequences = count_gapless_sequences(
        [row for row in packed if row.id >= 0], 2048
    )
    assert num_sequences <= 1.01 * count_best_fit_bins(lengths, 2048)


def test_packing_is_independent_of_range_size(spark):
    rng = random.Random(3)
    pieces_df = create_small_df(
        spark,
        enumerate(rng.choices(range(1, 17), k=400) + [5] * 200),
        "id long, length int",
    )
    single_range, multi_range = (
        sorted(pack_best_fit(pieces_df, 16, ["id"], range_rows=num_rows).collect())
        for num_rows in (10_000, 100)
    )
    assert single_range == multi_range


def test_lower_bound_accounts_for_total_length_and_piece_count():
    def compute_lower_bound(piece_lengths, free_space):
        return min_sequences_needed(
            *(
                np.bincount(np.array(sizes, int), minlength=11)
                for sizes in (piece_lengths, free_space)
            )
        )

    assert compute_lower_bound([6, 6, 6], []) == 3
    assert compute_lower_bound([4] * 5, [3, 3, 8]) == 2
    assert compute_lower_bound([9, 2, 2], [5]) == 1


def test_empty_input(spark):
    packed_df = pack_best_fit(
        token_pieces(create_documents_df(spark, []), tokenizer_path(), 8, 0),
        8,
        ["doc_id"],
    )
    assert packed_df.collect() == assemble_sequences(packed_df).collect() == []
