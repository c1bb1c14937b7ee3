"""Test exact deduplication against a dict-based reference implementation."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hearthlens.llm.exact_duplicates import exact_duplicate_groups, md5_digest
from tests.llm.corpora import create_documents_df

LONG_TEXT = "word " * 200_000
ROWS = [
    *[
        (5, "a b"),
        (3, "a \t\n b"),
        (8, "a\x0bb"),
        (9, " a b"),
        (10, "A b"),
        (11, "a b"),
        (12, "a b "),
        (2, "a b\r\n"),
    ],
    *[
        (20, None),
        (21, ""),
        (22, " "),
        (23, "\n\n"),
        (30, "twice"),
        (30, "twice"),
        (31, "once"),
        (None, "a b"),
    ],
    *[(40, LONG_TEXT), (41, LONG_TEXT), (42, LONG_TEXT + "more")],
    *((doc_id, "a third of all rows") for doc_id in range(100, 130)),
]


@pytest.mark.parametrize(
    "digest",
    [md5_digest, lambda content: F.length(content) % 2],
    ids=["md5", "colliding"],
)
def test_groups_by_normalized_text_despite_hash_collisions(spark, digest):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        if doc_id is not None:
            groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = [
        (
            doc_id,
            min(ids),
            len(ids),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for rank, doc_id in enumerate(sorted(ids))
    ]
    assert Counter(
        exact_duplicate_groups(
            create_documents_df(spark, ROWS), digest=digest
        ).collect()
    ) == Counter(expected)


def test_empty_input(spark):
    assert exact_duplicate_groups(create_documents_df(spark, [])).collect() == []
