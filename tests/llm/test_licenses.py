"""Test seed-based license notice matching against brute-force edit distance. Misspellings are intentional."""

import random

import pytest

from hearthlens.llm.licenses import LicenseNotice, NoticeFinder, find_notices, fold
from tests.llm.corpora import create_documents_df


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_seed_filter_misses_no_match_within_max_edit_distance():
    rng = random.Random(0)
    notice = LicenseNotice("gpl", "general public license", 3)
    finder = NoticeFinder([notice])
    seen_distances = set()
    for _ in range(300):
        chars = list(notice.phrase)
        for _ in range(rng.randrange(6)):
            position = rng.randrange(len(chars))
            chars[position : position + rng.randrange(2)] = rng.choice(
                ["", "x", " ", "é"]
            )
        text = rng.choice(["", "the "]) + "".join(chars) + rng.choice(["", " v 3"])
        words = fold(text).split()
        candidates = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(
            edit_distance(candidate, notice.phrase) for candidate in candidates
        )
        matches = finder.scan(text)[1]
        assert [match[2] for match in matches] == (
            [min_distance] if min_distance <= 3 else []
        )
        assert all(
            edit_distance(fold(text[start:end]), notice.phrase) == min_distance
            for *_, start, end in matches
        )
        seen_distances.add(min(min_distance, 4))
    assert seen_distances == {0, 1, 2, 3, 4}


def test_matches_report_word_index_and_span_in_original_text(spark):
    rows = [
        (1, "é😀 -- The MIT_License; mit\nlicence. Submit license, hit license."),
        (2, "word " * 200_000 + "Apachee License"),
        (3, "GNU Lesser General Public License"),
        *[(4, None), (5, "?!"), (5, "?!"), (None, "all rights reserved")],
    ]
    actual = find_notices(create_documents_df(spark, rows)).collect()
    texts = dict(rows)
    assert len(actual) == len(rows)
    assert {
        row.doc_id: (
            row.n_words,
            [
                (m.label, m.edits, m.word, texts[row.doc_id][m.start : m.end])
                for m in row.matches
            ],
        )
        for row in actual
    } == {
        1: (10, [("mit", 0, 2, "MIT_License"), ("mit", 1, 4, "mit\nlicence")]),
        2: (200_002, [("apache", 1, 200_000, "Apachee License")]),
        3: (
            5,
            [
                ("lgpl", 0, 1, "Lesser General Public License"),
                ("gpl", 0, 2, "General Public License"),
            ],
        ),
        4: (0, []),
        5: (0, []),
        None: (3, [("proprietary", 0, 0, "all rights reserved")]),
    }


def test_empty_input_and_invalid_notice(spark):
    assert find_notices(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="too short"):
        find_notices(
            create_documents_df(spark, []), notices=[LicenseNotice("x", "ab", 2)]
        )
