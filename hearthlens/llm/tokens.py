"""Tokenise texts and split their token ids into pieces that fit the sequence length."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hearthlens.llm.arrays import (
    factorize,
    lengths_to_offsets,
    concat_ranges,
    explode_indices,
)
from hearthlens.llm.corpus import Columns, map_chunks, select_texts
from hearthlens.llm.words import Words

# Maximum number of token ids cached per worker: about 120 MB, including the word hashes.
MAX_CACHED_IDS = 2**24

_WORDS_PER_CALL = 64
_PROBE_TEXT = " It's  42 o'clock,\tISN'T it?\n\nYes \x0b\x0c\r é ́ (é) ... 1 2 Σ aΣ "


class Encoder:
    """Caching wrapper that returns the same ids as the underlying tokenizer, without adding special tokens.

    If a probe text shows that the tokenizer discards whitespace, a text's ids are the concatenated ids of its words.
    Each distinct word is then tokenised once and cached by its 64-bit hash, which saves most of the work.
    """

    def __init__(self, tokenizer_json: str, max_remembered_ids: int = MAX_CACHED_IDS):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._max_remembered_ids = max_remembered_ids
        self.by_word = np.array_equal(
            self._whole([_PROBE_TEXT])[0], self._whole(_PROBE_TEXT.split())[0]
        )
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.int64), np.empty(0, np.uint32)
        self._starts, self._lengths = np.empty(0, np.int32), np.empty(0, np.int32)

    def _whole(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )

    def _learn(
        self, hashes: np.ndarray, insert_idx: np.ndarray, words: list[str]
    ) -> None:
        """Tokenise new words and insert them into the hash-sorted cache at ``insert_idx``."""
        ids, word_idx = [self._ids], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            word_idx.append(np.array(encoding.word_ids, np.int64) + start)
        lengths = np.bincount(np.concatenate(word_idx), minlength=len(words))
        self._hashes = np.insert(self._hashes, insert_idx, hashes)
        self._starts = np.insert(
            self._starts, insert_idx, len(self._ids) + lengths_to_offsets(lengths)[:-1]
        )
        self._lengths = np.insert(self._lengths, insert_idx, lengths)
        self._ids = np.concatenate(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self.by_word:
            return self._whole(texts.to_pylist())
        if len(self._ids) + len(self._hashes) > self._max_remembered_ids:
            self._forget()
        words = Words.of(texts)
        codes, positions = factorize(words.hashes)
        order = np.argsort(words.hashes[positions])
        hashes = words.hashes[positions[order]]
        insert_idx = np.searchsorted(self._hashes, hashes)
        if (
            is_new := insert_idx == np.searchsorted(self._hashes, hashes, "right")
        ).any():
            self._learn(
                hashes[is_new],
                insert_idx[is_new],
                words.spell(positions[order[is_new]]).to_pylist(),
            )
        cache_idx = np.empty(len(order), np.int64)
        cache_idx[order] = np.searchsorted(self._hashes, hashes)
        starts = self._starts[cache_idx][codes]
        lengths = self._lengths[cache_idx][codes]
        return self._ids[concat_ranges(starts, lengths)], np.diff(
            lengths_to_offsets(lengths)[words.offsets]
        )


@dataclass
class _BroadcastEncoder:
    """Broadcast wrapper for a lazily built encoder, which a worker reuses across a job's tasks and then releases."""

    definition: str

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.definition)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, capacity: int, end_id: int
) -> Columns:
    terminated_ids = np.insert(ids, lengths_to_offsets(counts)[1:], end_id).astype(
        "<u4", copy=False
    )
    doc_idx, piece_idx = explode_indices(counts // capacity + 1)
    lengths = np.minimum(counts[doc_idx] + 1 - piece_idx * capacity, capacity)
    return {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx,
        "start": piece_idx * capacity,
        "length": lengths,
        "ids": [
            terminated_ids[start:end].tobytes()
            for start, end in pairwise(lengths_to_offsets(lengths))
        ],
    }


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and split the ids into pieces of at most ``capacity`` tokens.

    The result has columns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. Only documents with more than
    ``capacity`` ids are split, and every piece but the last is full. ``start`` is the piece's token offset in the
    document, and ``ids`` holds little-endian unsigned 32-bit integers. ``tokenizer_path`` is a local file in the
    format of the tokenizers library; its contents are broadcast to the executors.

    A null or empty text yields one piece containing only the end id. Duplicate rows and rows with a null id are
    treated as ordinary documents. Empty input gives an empty result, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("The capacity must be 1 or more.")
    encoder_bc = docs.sparkSession.sparkContext.broadcast(
        _BroadcastEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        return _split_into_pieces(
            chunk["doc_id"],
            *encoder_bc.value.encoder.encode(chunk["text"]),
            capacity,
            end_id,
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(select_texts(docs, id_col, text_col), encode_chunk, schema)
