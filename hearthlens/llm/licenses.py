"""Fuzzy search for short licence notices.

By the pigeonhole principle, if a phrase is split into k + 1 seeds, any match with at most k edits contains one
of them exactly. An Aho-Corasick automaton finds the seeds of all notices in a single pass, and bounded edit
distance matching then verifies a small window around each candidate.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from hearthlens.llm.corpus import Columns, map_chunks, select_texts
from hearthlens.llm.words import ALPHANUMERIC


class LicenseNotice(NamedTuple):
    """A phrase that identifies a licence. If ``keyword`` is set, a match must contain it exactly, as whole words."""

    label: str
    phrase: str
    max_edits: int
    keyword: str = ""


# Common notices. Short names are required as keywords because a single edit could turn them into another word.
LICENSE_NOTICES = (
    LicenseNotice("mit", "mit license", 1, "mit"),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("apache", "apache license", 2),
    LicenseNotice("gpl", "general public license", 3),
    LicenseNotice("lgpl", "lesser general public license", 3),
    LicenseNotice("agpl", "affero general public license", 3),
    LicenseNotice("mpl", "mozilla public license", 3),
    LicenseNotice("epl", "eclipse public license", 3),
    LicenseNotice("bsd", "bsd license", 1, "bsd"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by", "cc by 4 0", 1, "cc by"),
    LicenseNotice("cc-by-sa", "cc by sa", 0),
    LicenseNotice("cc-by-nc", "cc by nc", 0),
    LicenseNotice("cc-by-nd", "cc by nd", 0),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("proprietary", "all rights reserved", 2),
)

_MATCHES_SCHEMA = "array<struct<label: string, phrase: string, edits: int, similarity: double, word: long, start: long, end: long>>"
_NORMALISATION_TABLE = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
).lower()
_WORD_PATTERN = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


class _NoticeMatch(NamedTuple):
    """A verified match of a notice in normalised text."""

    start: int
    end: int
    edits: int
    notice: LicenseNotice


def fold(text: str) -> str:
    """Normalise text: lowercase A-Z, split on non-alphanumeric ASCII, and join the words with single spaces."""
    return b" ".join(text.encode().translate(_NORMALISATION_TABLE).split()).decode()


class NoticeFinder:
    """Finds notices in one text at a time."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        seeds = defaultdict(list)
        self._patterns = {}
        for raw_notice in notices:
            notice = raw_notice._replace(
                phrase=fold(raw_notice.phrase), keyword=fold(raw_notice.keyword)
            )
            num_seeds = notice.max_edits + 1
            if len(notice.phrase) < num_seeds:
                raise ValueError(
                    f"The phrase {raw_notice.phrase!r} is too short for {notice.max_edits} edits."
                )
            for start, end in pairwise(
                len(notice.phrase) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seeds[notice.phrase[start:end]].append((notice, end))
            phrase = regex.escape(notice.phrase)
            self._patterns[notice] = [
                regex.compile(f"(?:{phrase}){{e<={edits}}}")
                for edits in range(num_seeds)
            ]
        if not seeds:
            raise ValueError("There is no notice to look for.")
        self._seeds = ahocorasick.Automaton()
        for seed, occurrences in seeds.items():
            self._seeds.add_word(seed, occurrences)
        self._seeds.make_automaton()

    def _verify(
        self, padded: str, notice: LicenseNotice, expected_start: int
    ) -> Iterator[_NoticeMatch]:
        """Yield the word-aligned spans near ``expected_start`` that match the notice within its ``max_edits``."""
        max_edits = notice.max_edits
        expected_end = expected_start + len(notice.phrase)
        starts = range(
            max(expected_start - max_edits, 1),
            min(expected_start + max_edits + 1, len(padded)),
        )
        ends = range(
            max(expected_end - max_edits, 1),
            min(expected_end + max_edits + 1, len(padded)),
        )
        for start in (pos for pos in starts if padded[pos - 1] == " "):
            for end in (pos for pos in ends if padded[pos] == " "):
                if (
                    not notice.keyword
                    or f" {notice.keyword} " in padded[start - 1 : end + 1]
                ):
                    edit_counts = (
                        n
                        for n, pattern in enumerate(self._patterns[notice])
                        if pattern.fullmatch(padded[start:end])
                    )
                    if (edits := next(edit_counts, None)) is not None:
                        yield _NoticeMatch(start, end, edits, notice)

    def _hits(self, padded: str) -> list[_NoticeMatch]:
        """Return verified matches sorted by start. Where a notice's matches overlap, keep those with fewest edits."""
        candidates = {
            (notice, last_pos + 1 - end)
            for last_pos, occurrences in self._seeds.iter(padded)
            for notice, end in occurrences
        }
        by_notice = defaultdict(list)
        for hit in sorted(
            {
                hit
                for candidate in candidates
                for hit in self._verify(padded, *candidate)
            }
        ):
            accepted = by_notice[hit.notice]
            if (
                not accepted
                or accepted[-1].end <= hit.start
                or accepted[-1].edits == hit.edits == 0
            ):
                accepted.append(hit)
            elif hit.edits < accepted[-1].edits:
                accepted[-1] = hit
        return sorted(hit for hits in by_notice.values() for hit in hits)

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count of ``text`` and its notice matches."""
        normalised = fold(text)
        padded = f" {normalised} "
        hits = self._hits(padded)
        spans = [match.span() for match in _WORD_PATTERN.finditer(text)] if hits else []
        matches, first_word, cursor = [], 0, 1
        for start, end, edits, notice in hits:
            first_word = first_word + padded.count(" ", cursor, start)
            cursor = start
            last_word = first_word + padded.count(" ", start, end)
            similarity = 1 - edits / len(notice.phrase)
            matches.append(
                (
                    notice.label,
                    notice.phrase,
                    edits,
                    similarity,
                    first_word,
                    spans[first_word][0],
                    spans[last_word][1],
                )
            )
        return normalised.count(" ") + bool(normalised), matches


@lru_cache(maxsize=4)
def _get_finder(notices: tuple[LicenseNotice, ...]) -> NoticeFinder:
    return NoticeFinder(notices)


def _scan(chunk: pa.RecordBatch, notices: tuple[LicenseNotice, ...]) -> Columns:
    n_words, matches = zip(
        *map(_get_finder(notices).scan, chunk["text"].to_pylist()), strict=True
    )
    return {"doc_id": chunk["doc_id"], "n_words": n_words, "matches": matches}


def find_notices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: Sequence[LicenseNotice] = LICENSE_NOTICES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``matches`` in text order for each row, without a shuffle.

    A match spans whole words. It holds the notice's ``label`` and ``phrase``, the number of ``edits`` and the
    resulting ``similarity``, the zero-based index of its first ``word``, and its ``start`` and exclusive ``end``
    as code point offsets into the original text. Matches of different notices may overlap, and all are reported.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows and rows with a null id are
    processed like any other. Empty input gives an empty result, and other columns are ignored.
    """
    notices = tuple(notices)
    # Build the finder on the driver so that an invalid notice fails before any task starts.
    _get_finder(notices)
    schema = f"doc_id long, n_words long, matches {_MATCHES_SCHEMA}"
    return map_chunks(
        select_texts(docs, id_col, text_col), partial(_scan, notices=notices), schema
    )
