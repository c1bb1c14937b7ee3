"""Test detection and redaction of PII and the terms that disclose it. All addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthlens.llm import sanitisation
from hearthlens.llm.entities import PII_ENTITY_KINDS, find_mentions
from hearthlens.llm.sanitisation import (
    SanitisationPolicy,
    find_disclosing_terms,
    sanitise,
    stem,
    make_taxonomy_generaliser,
)
from tests.llm.corpora import ascii_lower, create_documents_df, generate_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
POLICY = SanitisationPolicy(
    generalisations=(
        make_taxonomy_generaliser({"oboist": "musician", "drummer": "musician"}),
        stem(4),
    )
)
FILLER = "the end " * 100_000
ROWS = [
    (1, "the oboist Quixby ada@example.com of Northam"),
    (2, f"é😀 Northam oboist ADA@example.com quixby the. {FILLER} Quixby"),
    (3, "the Zanzo host is 192.0.2.7"),
    (4, None),
    (5, ""),
    (6, "call +4111 1111 1111 1111, not @home"),
    (None, "the Quixby"),
    *((doc_id, "the drummer of Norton") for doc_id in [*range(10, 60), 59]),
]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            ["a", "_", "@", ".", "1", "25", " ", "-", "+", "(", "b.c", "1.2.", "é"]
        ),
        max_size=25,
    )
)
def test_optimised_patterns_match_reference_patterns(parts):
    text = "".join(parts)
    for kind in PII_ENTITY_KINDS:
        expected_matches = re.finditer(REFERENCE_PATTERNS[kind.name], text)
        assert [match.span() for match in regex.finditer(kind.pattern, text)] == [
            match.span() for match in expected_matches
        ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b.c_d@e.f", [("email", 0, 5), ("email", 5, 11)]),
        ("192.0.2.256 0255.0.2.1", [("ip", 12, 22)]),
        ("999.1.2.3.4", []),
        ("4111-1111-1111-1111, 4111111111111112", [("card", 0, 19)]),
        ("+1 (202) 555-0100, +1 202 555", [("phone", 0, 17)]),
    ],
)
def test_matches_are_validated_and_not_retried(text, expected):
    assert [mention[:3] for mention in find_mentions(text)] == expected


def test_long_character_runs_are_scanned_in_linear_time():
    assert find_mentions("a" * 500_000 + " @ " + "7" * 500_000 + ".1.1.1") == []


def test_disclosure_is_measured_over_all_documents(spark):
    rows_by_term = {
        row.term: row
        for row in find_disclosing_terms(
            create_documents_df(spark, ROWS), policy=POLICY
        ).collect()
    }
    assert {term: row.entity for term, row in rows_by_term.items()} == {
        **dict.fromkeys(
            ["oboist", "oboi*", "northam", "quixby", "quix*", "é😀", "end"],
            "email:ada@example.com",
        ),
        **dict.fromkeys(["zanzo", "zanz*", "host", "host*", "is"], "ip:192.0.2.7"),
        **dict.fromkeys(
            ["call", "call*", "not", "home", "home*"], "card:4111111111111111"
        ),
    }
    assert rows_by_term["quixby"].entity_bits == pytest.approx(math.log2(len(ROWS) / 2))
    assert rows_by_term["quixby"].revealed_bits == pytest.approx(
        math.log2(2 * len(ROWS) / (2 * 3))
    )


def test_disclosing_terms_are_generalised_or_removed_and_other_documents_are_unchanged(
    spark,
):
    rows = sanitise(create_documents_df(spark, ROWS), policy=POLICY).collect()
    assert len(rows) == len(ROWS)
    expected_changes = {
        1: "the <musician>  [EMAIL] of nort*",
        2: f" nort* <musician> [EMAIL]  the. {FILLER.replace('end', '')} ",
        3: "the    [IP]",
        6: " +[CARD],  @",
    }
    assert {row.doc_id: row.text for row in rows} == {
        doc_id: text or "" for doc_id, text in ROWS
    } | expected_changes
    assert all(bool(row.spans) == (row.doc_id in expected_changes) for row in rows)
    spans = next(row.spans for row in rows if row.doc_id == 2)
    assert [(span.kind, ROWS[1][1][span.start : span.end]) for span in spans] == [
        ("email", "ADA@example.com"),
        *(
            ("term", word)
            for word in (
                "é😀",
                "Northam",
                "oboist",
                "quixby",
                *["end"] * 100_000,
                "Quixby",
            )
        ),
    ]


def _sanitise_texts(spark, texts):
    """Sanitise the texts as part of a corpus in which only "the" and "end" are common terms."""
    docs_df = create_documents_df(spark, list(enumerate([*texts, *["the end"] * 60])))
    rows = (
        sanitise(docs_df, policy=SanitisationPolicy(generalisations=()))
        .orderBy("doc_id")
        .collect()
    )
    return [row.text for row in rows[: len(texts)]]


def test_term_is_redacted_regardless_of_distance_from_mention(spark):
    gap = "the end " * 20
    texts = [f"Northam ada@example.com {gap}Quixby"] * 2 + [
        f"ada@example.com {gap}Northam"
    ]
    assert _sanitise_texts(spark, texts) == [f" [EMAIL] {gap}"] * 2 + [f"[EMAIL] {gap}"]


def test_words_inside_mentions_do_not_count_towards_document_frequency(spark):
    texts = ["Ada ada@example.com"] * 2 + ["the ada@example.com"] * 8
    assert _sanitise_texts(spark, texts) == [" [EMAIL]"] * 2 + ["the [EMAIL]"] * 8


def test_entity_in_single_document_is_protected(spark):
    assert _sanitise_texts(spark, ["the Zanzo zed@example.com end"]) == [
        "the  [EMAIL] end"
    ]


def test_redacts_every_name_in_long_contact_list(spark):
    contact_list = "".join(f"name{i} user{i}@example.com;" for i in range(20_000))
    assert _sanitise_texts(spark, [contact_list]) == [" [EMAIL];" * 20_000]


def test_long_list_with_entries_repeated_in_other_documents_takes_linear_time(spark):
    entries = [f"name{i} user{i}@example.com the end;" for i in range(20_000)]
    assert _sanitise_texts(spark, ["".join(entries), *entries]) == [
        " [EMAIL] the end;" * n for n in [20_000] + [1] * 20_000
    ]


def reference_term_spans(texts, strictness):
    """Yield each text's redacted spans and their replacements, using brute-force entity-term co-occurrence counts."""
    entities_by_doc, words_by_doc = [], []
    for text in texts:
        mentions = list(re.finditer(REFERENCE_PATTERNS["email"], text))
        entities_by_doc.append({mention.group() for mention in mentions})
        word_matches = re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)
        )
        non_mention_words = [
            word
            for word in word_matches
            if not any(m.start() <= word.start() < m.end() for m in mentions)
        ]
        words_by_doc.append(
            {
                w.span(): [w[0], *(w[0][:n] + "*" for n in (5, 3) if len(w[0]) >= n)]
                for w in non_mention_words
            }
        )
    terms_by_doc = [
        {term for levels in doc_words.values() for term in levels}
        for doc_words in words_by_doc
    ]
    entity_counts, term_counts = (
        Counter(item for items in sets for item in items)
        for sets in (entities_by_doc, terms_by_doc)
    )
    pair_counts = Counter(
        (entity, term)
        for entities, terms in zip(entities_by_doc, terms_by_doc)
        for entity in entities
        for term in terms
    )

    def discloses(entity, term):
        entity_bits = math.log2(len(texts) / entity_counts[entity])
        return entity_bits + math.log2(
            pair_counts[entity, term] / term_counts[term]
        ) >= max(entity_bits / strictness, 1e-12)

    for entities, terms, doc_words in zip(entities_by_doc, terms_by_doc, words_by_doc):
        disclosing_terms = {
            term
            for term in terms
            if any(discloses(entity, term) for entity in entities)
        }
        redacted = {
            span: levels
            for span, levels in doc_words.items()
            if levels[0] in disclosing_terms
        }
        yield [
            (*span, next((term for term in levels if term not in disclosing_terms), ""))
            for span, levels in redacted.items()
        ]


@pytest.mark.parametrize(
    "is_divided", [False, True], ids=["whole", "in tiles, without broadcasts"]
)
def test_term_spans_match_reference_on_random_corpus(spark, monkeypatch, is_divided):
    if is_divided:
        monkeypatch.setattr(sanitisation, "TILE_PAIRS", 20)
        monkeypatch.setattr(sanitisation, "MAX_BROADCAST_BYTES", 0)
    rng, texts = random.Random(0), []
    for _ in range(400):
        user_ids = [int(150 ** rng.random()) for _ in range(rng.randrange(3))]
        pii_snippets = (
            f"user{user_id}@example.com {f'town{user_id % 40}' * (rng.random() < 0.7)}"
            for user_id in user_ids
        )
        texts.append(" ".join([generate_text(rng, rng.randrange(30)), *pii_snippets]))
    rows = (
        sanitise(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    expected = list(reference_term_spans(texts, SanitisationPolicy().strictness))
    assert [
        [span[1:] for span in row.spans if span.kind == "term"] for row in rows
    ] == expected
    assert sum(map(len, expected)) > 500


def test_empty_table(spark):
    assert sanitise(create_documents_df(spark, [])).collect() == []
