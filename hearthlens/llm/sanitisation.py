"""Information-theoretic text sanitisation, based on Sánchez and Batet's C-sanitisation (2016).

Masking an address is not enough if a reader who knows the corpus can infer it from the surrounding words. An
entity ``c`` has an information content of IC(c) = -log2 p(c) bits, of which a term ``t`` reveals the pointwise
mutual information PMI(c; t) = log2 p(c, t) / (p(c) p(t)). A term that reveals at least IC(c) / strictness is
replaced by its most specific generalisation below that threshold, or removed if there is none. Probabilities
are document frequencies divided by the total number of documents.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlens.llm.arrays import value_counts, factorize
from hearthlens.llm.corpus import Columns, iter_chunks, map_chunks, select_texts
from hearthlens.llm.entities import PII_ENTITY_KINDS, EntityKind, Mention, find_mentions
from hearthlens.llm.sieve import BloomFilter
from hearthlens.llm.words import ALPHANUMERIC, Words, hash_strings
from hearthlens.operators.joins import prepare_lookup_table
from hearthlens.workspace import materialize

# Span kind for terms that are redacted because they co-occur with an entity.
TERM_KIND = "term"

# Approximate limit on the entity-term pairs that one task generates for a single document.
TILE_PAIRS = 1_000_000

# Broadcast threshold for the entity and unresolved-term tables, and the estimated row size excluding its text.
MAX_BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 64

# A task flushes its partial counts once it has buffered more than this many terms.
_MAX_BUFFERED_TERMS = 500_000

# Margin, in bits, that keeps an upper bound valid despite floating-point rounding.
_ROUNDING_TOLERANCE = 1e-9

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, replacement: string>>"
)

# Maps each lower-case word to a broader term, or to null if it has none.
Generalisation = Callable[[pa.Array], pa.Array]


def stem(prefix_length: int) -> Generalisation:
    """Return a generalisation that maps a word to its first ``prefix_length`` characters plus a wildcard."""

    def generalise(words: pa.Array) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, prefix_length), "*", ""
        )
        return pc.if_else(
            pc.greater_equal(pc.utf8_length(words), prefix_length), stems, None
        )

    return generalise


def make_taxonomy_generaliser(taxonomy: Mapping[str, str]) -> Generalisation:
    """Return a generalisation that maps each word in ``taxonomy`` to its concept, wrapped in angle brackets."""
    known_words = pa.array(list(taxonomy), pa.string())
    concepts = [f"<{concept}>" for concept in taxonomy.values()]
    return lambda words: pa.array(concepts, pa.string()).take(
        pc.index_in(words, known_words)
    )


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configuration for which entity kinds to protect and how strictly.

    A term co-occurs with an entity if it appears anywhere in the same document, outside entity mentions. Every pair
    is scored, even if it occurs in only one document. A ``strictness`` of 1 redacts only terms that imply the entity,
    while 2 redacts terms that reveal half its bits. ``generalisations`` are ordered from most specific to broadest.
    """

    kinds: Sequence[EntityKind] = PII_ENTITY_KINDS
    strictness: float = 1.25
    generalisations: Sequence[Generalisation] = (stem(5), stem(3))

    def may_apply(self, text: Column) -> Column:
        """Return a regex prefilter that is false only for texts with no entity mentions."""
        return text.rlike("|".join(f"(?:{kind.hint})" for kind in self.kinds))

    def is_disclosed(self, entity_bits: str, revealed_bits: str) -> Column:
        """Check whether ``revealed_bits`` meets the disclosure threshold for an entity with ``entity_bits``."""
        return F.expr(
            f"{revealed_bits} > 0 AND ({revealed_bits}) * {self.strictness} >= {entity_bits}"
        )

    def reach(self, documents: int) -> Column:
        """Return an upper bound on the IC of any entity a term can disclose, as PMI never exceeds the term's own IC."""
        return (
            F.expr(f"log2(try_divide({documents}, with_term))") * self.strictness
            + _ROUNDING_TOLERANCE
        )

    def terms_of(self, texts: pa.Array) -> tuple[Words, np.ndarray, list[pa.Array]]:
        """Return the words, their ids, and arrays indexed by id: the vocabulary, then each generalisation of it."""
        words = Words.of(pc.ascii_lower(texts), ALPHANUMERIC)
        word_ids, vocabulary = words.vocabulary()
        return (
            words,
            word_ids,
            [
                vocabulary,
                *(generalise(vocabulary) for generalise in self.generalisations),
            ],
        )


class _ParsedText(NamedTuple):
    """A text's mentions, the ids of the words inside them, and the ids and code-point spans of its other words."""

    mentions: list[Mention]
    masked: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _parse_texts(
    texts: pa.Array, policy: SanitisationPolicy
) -> tuple[list[_ParsedText], list[tuple[str | None, ...]]]:
    """Return the parsed texts and, indexed by word id, each word's terms from most specific to broadest."""
    words, word_ids, levels = policy.terms_of(texts)
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
    origins, starts, ends = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (
            words.text_starts,
            words.starts,
            words.starts + words.lengths,
        )
    )
    parsed_texts = []
    for text, origin, (first, last) in zip(
        texts.to_pylist(), origins[:-1], pairwise(words.offsets), strict=True
    ):
        mentions = find_mentions(text, policy.kinds)
        word_starts = starts[first:last] - origin
        word_ends = ends[first:last] - origin
        unmasked = np.ones(last - first, bool)
        for mention in mentions:
            unmasked[
                np.searchsorted(word_ends, mention.start, "right") : np.searchsorted(
                    word_starts, mention.end
                )
            ] = False
        ids = word_ids[first:last]
        parsed_texts.append(
            _ParsedText(
                mentions,
                ids[~unmasked],
                ids[unmasked],
                word_starts[unmasked],
                word_ends[unmasked],
            )
        )
    return parsed_texts, list(
        zip(*(level.to_pylist() for level in levels), strict=True)
    )


def _extract_entities_and_terms(
    chunk: pa.RecordBatch, policy: SanitisationPolicy
) -> Columns:
    """Extract the entities, unmasked terms and mention-only terms of each document that has a mention."""
    parsed_texts, terms = _parse_texts(chunk["text"], policy)

    def distinct_terms(word_ids: np.ndarray) -> set[str]:
        return {
            term
            for word_id in set(word_ids.tolist())
            for term in terms[word_id]
            if term
        }

    columns: dict[str, list] = {"row_no": [], "entities": [], "terms": [], "masked": []}
    for row_no, parsed in zip(chunk["row_no"].to_pylist(), parsed_texts, strict=True):
        if parsed.mentions:
            unmasked_terms = distinct_terms(parsed.numbers)
            columns["row_no"].append(row_no)
            columns["entities"].append(
                list({mention.entity for mention in parsed.mentions})
            )
            columns["terms"].append(list(unmasked_terms))
            columns["masked"].append(
                list(distinct_terms(parsed.masked) - unmasked_terms)
            )
    return columns


def _chunk_document_frequencies(
    chunk: pa.RecordBatch, policy: SanitisationPolicy, wanted: BloomFilter
) -> pa.Table:
    """Compute the document frequency, within the chunk, of each term that passes the ``wanted`` filter."""
    words, word_ids, levels = policy.terms_of(chunk["text"])
    pair_word_ids, pair_rows = np.divmod(
        value_counts(word_ids * len(chunk) + words.owners)[0], len(chunk)
    )
    terms, counts = [], []
    for level in levels:
        hashes = hash_strings(level.fill_null(""))
        term_ids, unique_idx = factorize(hashes)
        is_wanted = wanted.passes(hashes)[pair_word_ids]
        term_doc_pairs, _ = value_counts(
            term_ids[pair_word_ids[is_wanted]] * len(chunk) + pair_rows[is_wanted]
        )
        matched_term_ids, doc_counts = value_counts(term_doc_pairs // len(chunk))
        terms.append(level.take(unique_idx[matched_term_ids]))
        counts.append(doc_counts)
    return pa.table(
        {"term": pa.concat_arrays(terms), "documents": np.concatenate(counts)}
    )


def _partition_document_frequencies(
    batches: Iterator[pa.RecordBatch], policy: SanitisationPolicy, wanted: BloomFilter
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies, pre-aggregated because its chunks mostly share the same terms."""
    buffer: list[pa.Table] = []
    for chunk in (chunk for batch in batches for chunk in iter_chunks(batch)):
        combined = pa.concat_tables(
            [*buffer, _chunk_document_frequencies(chunk, policy, wanted)]
        )
        sums = combined.group_by("term", use_threads=False).aggregate(
            [("documents", "sum")]
        )
        buffer = [sums.rename_columns({"documents_sum": "documents"})]
        if len(sums) > _MAX_BUFFERED_TERMS:
            yield from buffer.pop().to_batches()
    for remaining in buffer:
        yield from remaining.to_batches()


def _document_frequencies(
    texts: DataFrame, doc_terms: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """For each ``term`` in ``doc_terms``, count the texts that contain it outside a mention, as ``with_term``."""

    def hash_terms(terms: pa.Array) -> pa.Array:
        return pa.array(hash_strings(terms))

    term_filter = BloomFilter(
        doc_terms.selectExpr("explode(terms) AS term").distinct(),
        F.arrow_udf(hash_terms, "long")("term"),
    )
    count_terms = partial(
        _partition_document_frequencies, policy=policy, wanted=term_filter
    )
    counts = texts.select("text").mapInArrow(count_terms, "term string, documents long")
    counts = counts.union(
        doc_terms.selectExpr("explode(masked) AS term", "-1L AS documents")
    )
    return (
        counts.groupBy("term")
        .agg(F.sum("documents").alias("with_term"))
        .where("with_term > 0")
    )


def _materialize_lookup(df: DataFrame, text_col: str) -> DataFrame:
    """Materialize a table of numeric columns and one text column, adding a broadcast hint if it is small enough."""
    materialized = materialize(df)
    (size_bytes,) = materialized.selectExpr(
        f"nvl(sum(octet_length({text_col}) + {_ROW_OVERHEAD_BYTES}), 0)"
    ).first()
    return (
        F.broadcast(materialized) if size_bytes <= MAX_BROADCAST_BYTES else materialized
    )


@dataclass(frozen=True)
class _Occurrences:
    """Entity and term occurrences per document, keyed by ``row_no``.

    Entities that occur in the same set of documents (``doc_set``) are disclosed by the same terms, so they are scored
    together. To limit skew, each document's (``doc_set``, ``term``) pairs are split into ``tiles`` of bounded size.
    """

    total: int
    policy: SanitisationPolicy
    entities: DataFrame
    """Mapping from each ``entity`` to its ``doc_set``."""
    doc_sets: DataFrame
    """One row per document and ``doc_set``, with ``entity_bits`` and the document frequency ``with_entity``."""
    terms: DataFrame
    """One row per document and term, with the document frequency ``with_term``, the maximum IC of the document's
    entities (``most_bits``), and the minimum IC of those that other documents also mention (``fewest_shared_bits``)."""

    @classmethod
    def of(
        cls, texts: DataFrame, doc_terms: DataFrame, policy: SanitisationPolicy
    ) -> "_Occurrences":
        total = texts.count()
        mentions = doc_terms.selectExpr(
            "row_no", "size(terms) terms", "explode(entities) entity"
        )
        agg_exprs = (
            "bit_xor(xxhash64(row_no)) doc_set",
            "count(*) with_entity",
            f"log2({total} / count(*)) entity_bits",
        )
        entities = _materialize_lookup(
            mentions.groupBy("entity").agg(*map(F.expr, agg_exprs)), "entity"
        )
        doc_sets = mentions.join(entities, "entity").drop("entity").distinct()
        doc_stats = doc_sets.groupBy("row_no").agg(
            F.expr("max(entity_bits) AS most_bits"),
            F.expr("min(IF(with_entity > 1, entity_bits, NULL)) AS fewest_shared_bits"),
            F.expr(f"int(sum(terms) DIV {TILE_PAIRS}) + 1 AS tiles"),
        )
        doc_stats = prepare_lookup_table(doc_stats)
        min_entity_bits = entities.agg(F.min("entity_bits")).first()[0] or 0.0
        # The vocabulary grows with the corpus, so use a sort-merge join and never broadcast it.
        counts = _document_frequencies(texts, doc_terms, policy).where(
            policy.reach(total) >= min_entity_bits
        )
        counts = materialize(counts).hint("merge")
        terms = (
            doc_terms.select("row_no", "terms")
            .join(doc_stats, "row_no")
            .withColumn("term", F.explode("terms"))
        )
        doc_sets = doc_sets.drop("terms").join(
            doc_stats.select("row_no", "tiles"), "row_no"
        )
        terms_with_counts = terms.drop("terms").join(counts, "term")
        return cls(
            total,
            policy,
            entities.select("entity", "doc_set"),
            doc_sets,
            terms_with_counts,
        )

    def candidates(self) -> DataFrame:
        """Return each document's (``doc_set``, ``term``) pairs whose term is rare enough to disclose the entities."""
        tiled_sets = self.doc_sets.selectExpr(
            "* EXCEPT (tiles)", "explode(sequence(0, tiles - 1)) AS tile"
        )
        tiled_terms = self.terms.selectExpr(
            "row_no", "term", "with_term", "pmod(hash(term), tiles) AS tile"
        )
        pairs = tiled_terms.join(
            tiled_sets.hint("shuffle_hash"), ["row_no", "tile"]
        ).drop("tile", "with_entity")
        return pairs.where(self.policy.reach(self.total) >= F.col("entity_bits"))

    def over_threshold(self, candidates: DataFrame) -> DataFrame:
        """Return the disclosing (``doc_set``, ``term``) pairs, with ``entity_bits`` and ``revealed_bits``."""
        pair_counts = candidates.groupBy(
            "doc_set", "term", "entity_bits", "with_term"
        ).count()
        scored = pair_counts.withColumn(
            "revealed_bits", F.expr("entity_bits + log2(count / with_term)")
        )
        return scored.where(
            self.policy.is_disclosed("entity_bits", "revealed_bits")
        ).drop("count", "with_term")

    def disclosing(self) -> DataFrame:
        """Return (``row_no``, ``term``) for each term that discloses an entity in its document. Rows may repeat.

        Most terms are resolved (``settled``) without generating pairs, because a single co-occurrence with the
        document's rarest entity already meets the threshold. This check also covers every entity that occurs in only
        one document. Only terms that are unresolved in some document are paired, and only with entities that occur in
        multiple documents.
        """
        is_resolved = self.policy.is_disclosed(
            "most_bits", "most_bits + log2(1 / with_term)"
        )
        may_disclose_shared = self.policy.reach(self.total) >= F.col(
            "fewest_shared_bits"
        )
        terms = self.terms.where(is_resolved | may_disclose_shared).withColumn(
            "settled", is_resolved
        )
        terms = materialize(terms.drop("most_bits", "fewest_shared_bits"))
        unresolved_terms = _materialize_lookup(
            terms.where("NOT settled").select("term").distinct(), "term"
        )
        shared_sets = self.doc_sets.where("with_entity > 1")
        terms_to_pair = terms.join(unresolved_terms, "term", "semi")
        candidates = materialize(
            replace(self, doc_sets=shared_sets, terms=terms_to_pair).candidates()
        )
        disclosing_pairs = candidates.join(
            self.over_threshold(candidates), ["doc_set", "term"], "semi"
        )
        return (
            terms.where("settled")
            .select("row_no", "term")
            .union(disclosing_pairs.select("row_no", "term"))
        )


def _replace(text: str, spans: list[tuple[str, int, int, str]]) -> str:
    """Replace the spans in ``text``. Overlapping spans are merged and use the first span's replacement."""
    parts, cursor = [], 0
    for _, start, end, replacement in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _redact_chunk(chunk: pa.RecordBatch, policy: SanitisationPolicy) -> Columns:
    parsed_texts, terms = _parse_texts(chunk["text"], policy)
    all_spans = []
    for parsed, disclosing in zip(
        parsed_texts, chunk["disclosing"].to_pylist(), strict=True
    ):
        spans = [
            (kind, start, end, f"[{kind.upper()}]")
            for kind, start, end, _ in parsed.mentions
        ]
        if unsafe_terms := set(disclosing or ()):
            for word_id, start, end in zip(
                parsed.numbers.tolist(), parsed.starts, parsed.ends, strict=True
            ):
                word, *broader = terms[word_id]
                if word in unsafe_terms:
                    spans.append(
                        (
                            TERM_KIND,
                            start,
                            end,
                            next(
                                (t for t in broader if t and t not in unsafe_terms), ""
                            ),
                        )
                    )
        all_spans.append(spans)
    redacted = [
        _replace(text, spans)
        for text, spans in zip(chunk["text"].to_pylist(), all_spans, strict=True)
    ]
    return {"doc_id": chunk["doc_id"], "text": redacted, "spans": all_spans}


def _find_candidates_and_terms(
    texts: DataFrame, policy: SanitisationPolicy
) -> tuple[DataFrame, DataFrame]:
    candidate_docs = texts.where(policy.may_apply(F.col("text"))).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    candidate_docs = materialize(candidate_docs)
    schema = (
        "row_no long, entities array<string>, terms array<string>, masked array<string>"
    )
    return candidate_docs, materialize(
        map_chunks(
            candidate_docs, partial(_extract_entities_and_terms, policy=policy), schema
        )
    )


def find_disclosing_terms(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    policy: SanitisationPolicy | None = None,
) -> DataFrame:
    """Report what ``sanitise`` redacts and why, as ``entity``, ``term``, ``entity_bits`` and ``revealed_bits``."""
    policy = policy or SanitisationPolicy()
    texts = select_texts(docs, id_col, text_col)
    occurrences = _Occurrences.of(
        texts, _find_candidates_and_terms(texts, policy)[1], policy
    )
    pairs = occurrences.over_threshold(occurrences.candidates()).join(
        occurrences.entities, "doc_set"
    )
    return pairs.select("entity", "term", "entity_bits", "revealed_bits")


def sanitise(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    policy: SanitisationPolicy | None = None,
) -> DataFrame:
    """Return ``doc_id``, the sanitised ``text`` and the replaced ``spans`` of the original text for each row.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``replacement``. Mentions
    come first, ordered by kind and start, followed by the disclosing terms. A document's entire text is sanitised
    against the entities it mentions, so a document with no mentions is unchanged.

    Null texts are treated as empty, and long texts are not truncated. Duplicate rows and rows with a null id are
    treated as ordinary documents. Empty input gives an empty result, and other columns are ignored.
    """
    policy = policy or SanitisationPolicy()
    texts = select_texts(docs, id_col, text_col)
    candidate_docs, doc_terms = _find_candidates_and_terms(texts, policy)
    occurrences = _Occurrences.of(texts, doc_terms, policy).disclosing()
    disclosing = occurrences.groupBy("row_no").agg(
        F.collect_set("term").alias("disclosing")
    )
    schema = f"doc_id long, text string, spans {_SPANS_SCHEMA}"
    redacted = map_chunks(
        candidate_docs.join(disclosing, "row_no", "left"),
        partial(_redact_chunk, policy=policy),
        schema,
    )
    unchanged = texts.where(~policy.may_apply(F.col("text"))).withColumn(
        "spans", F.array().cast(_SPANS_SCHEMA)
    )
    return unchanged.unionByName(redacted)
