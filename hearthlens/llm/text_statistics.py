"""Language-agnostic document statistics that distinguish prose from lists, repetition and noise."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hearthlens.llm.arrays import mix64, factorize
from hearthlens.llm.corpus import Columns, map_chunks
from hearthlens.llm.words import Words, hash_strings

_PUNCTUATION = ".,;:!?'\"()-"
_CHARACTER_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "punctuation_share": _PUNCTUATION,
    "symbol_share": "".join(
        char for char in string.punctuation if char not in _PUNCTUATION
    ),
}
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))

STATISTICS = (
    "words",
    "mean_word_bytes",
    "mean_line_words",
    *_CHARACTER_CLASSES,
    "short_word_share",
    "letter_word_share",
    "sentence_end_share",
    "top_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)


def _count_occurrences(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair."""
    codes, positions = factorize(hashes + mix64(text_idx))
    return text_idx[positions], np.bincount(codes)


def compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text. Ratios with a zero denominator are 0."""
    words = Words.of(texts)
    split = pc.split_pattern(texts, "\n")
    non_empty = pc.not_equal(split.flatten(), "")
    line_text_idx = split.value_parent_indices().filter(non_empty).to_numpy()
    lines = split.flatten().filter(non_empty)

    def count_per_text(text_idx: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, minlength=len(texts))

    def word_ratio(selection: np.ndarray) -> np.ndarray:
        return count_per_text(words.owners[selection]) / np.maximum(words.counts, 1)

    def duplicate_ratio(
        text_idx: np.ndarray, distinct_text_idx: np.ndarray
    ) -> np.ndarray:
        return (
            count_per_text(text_idx) - count_per_text(distinct_text_idx)
        ) / np.maximum(count_per_text(text_idx), 1)

    spans = zip(words.text_starts[:-1], words.text_starts[1:] - 1, strict=True)
    byte_counts = np.stack(
        [np.bincount(words.data[start:end], minlength=256) for start, end in spans]
    )
    char_counts = np.maximum(pc.utf8_length(texts).to_numpy(), 1)
    distinct_word_text_idx, word_counts = _count_occurrences(words.owners, words.hashes)
    top_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_counts, distinct_word_text_idx, word_counts)
    hashes, text_idx = words.hashes, words.owners
    same_text = text_idx[2:] == text_idx[:-2]
    trigram_text_idx = text_idx[2:][same_text]
    trigrams = (mix64(mix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:])[same_text]
    return {
        "words": words.counts.astype(float),
        "mean_word_bytes": np.bincount(text_idx, words.lengths, len(texts))
        / np.maximum(words.counts, 1),
        "mean_line_words": words.counts / np.maximum(count_per_text(line_text_idx), 1),
        **{
            name: byte_counts[:, list(chars.encode())].sum(axis=1) / char_counts
            for name, chars in _CHARACTER_CLASSES.items()
        },
        "short_word_share": word_ratio(words.lengths <= 3),
        "letter_word_share": word_ratio(_IS_LETTER[words.data[words.starts]]),
        "sentence_end_share": word_ratio(
            _ENDS_SENTENCE[words.data[words.starts + words.lengths - 1]]
        ),
        "top_word_share": top_counts / np.maximum(words.counts, 1),
        "stutter_share": word_ratio(
            np.flatnonzero(
                (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
            )
        ),
        "repeated_word_share": duplicate_ratio(text_idx, distinct_word_text_idx),
        "repeated_trigram_share": duplicate_ratio(
            trigram_text_idx, _count_occurrences(trigram_text_idx, trigrams)[0]
        ),
        "repeated_line_share": duplicate_ratio(
            line_text_idx, _count_occurrences(line_text_idx, hash_strings(lines))[0]
        ),
    }


def text_statistics(texts_df: DataFrame) -> DataFrame:
    """Replace the ``text`` column, which must not contain nulls, with a double column for each of the ``STATISTICS``."""
    passthrough_schema = texts_df.drop("text").schema

    def compute_chunk(chunk: pa.RecordBatch) -> Columns:
        return {
            name: chunk[name] for name in passthrough_schema.names
        } | compute_statistics(chunk["text"])

    return map_chunks(
        texts_df,
        compute_chunk,
        ", ".join(
            [passthrough_schema.toDDL(), *(f"{name} double" for name in STATISTICS)]
        ),
    )
