"""Exact deduplication: find candidate groups by 128-bit hash, then verify them by comparing the full text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlens.llm.corpus import select_texts_with_ids
from hearthlens.llm.sieve import BloomFilter
from hearthlens.workspace import materialize


def collapse_white_space(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. Single spaces are not matched, which saves most of the work."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def md5_digest(content: Column) -> Column:
    """Return the 128-bit MD5 digest of a text as binary."""
    return F.unhex(F.md5(content))


def _group_by_content(contents: DataFrame) -> DataFrame:
    """Group rows with identical ``digest`` and ``content``.

    Duplicates are pre-aggregated within each input partition, which salts hot keys and shuffles each text
    once per partition. The final aggregation merges only the texts; the id lists stay in their partial groups.
    """
    partial_groups = materialize(
        contents.withColumn("salt", F.spark_partition_id())
        .groupBy("digest", "salt", "content")
        .agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))
        .withColumn("bundle", F.monotonically_increasing_id())
    )
    group_summaries = (
        partial_groups.groupBy("digest", "content")
        .agg(
            F.expr("min(struct(ids[0] AS doc_id, bundle)) AS keeper"),
            F.expr("sum(size(ids)) AS group_size"),
            F.expr("collect_list(bundle) AS bundles"),
        )
        .selectExpr(
            "keeper",
            "group_size",
            "sha2(content, 256) AS text_sha256",
            "explode(bundles) AS bundle",
        )
    )
    members = partial_groups.select("bundle", "ids").join(group_summaries, "bundle")
    return members.selectExpr("*", "posexplode(ids) AS (place, doc_id)").selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "bundle = keeper.bundle AND place = 0 AS kept",
        "text_sha256",
    )


def exact_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = collapse_white_space,
    digest: Callable[[Column], Column] = md5_digest,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``text_sha256`` for every row.

    Among texts that are equal after normalisation, the one with the smallest id is kept. Only texts whose digest
    occurs more than once are shuffled; digest collisions never merge different texts.

    Null texts are treated as empty, and empty texts are duplicates of each other. Texts of any length are compared in
    full. Repeated rows are duplicates too: each is returned and counted, and exactly one row per group is ``kept``.
    Rows with a null id are dropped, empty input gives an empty result, and other columns are ignored.
    """
    texts = select_texts_with_ids(docs, id_col, text_col)

    def normalise_and_hash(df: DataFrame) -> DataFrame:
        contents = df.select("doc_id", normalise(F.col("text")).alias("content"))
        return contents.withColumn("digest", digest(F.col("content")))

    hashed = materialize(
        normalise_and_hash(texts).selectExpr(
            "doc_id", "digest", "sha2(content, 256) AS text_sha256"
        )
    )
    duplicate_digests = BloomFilter(
        hashed.groupBy("digest").count().where("count > 1"), F.xxhash64("digest")
    )
    candidate_ids = BloomFilter(
        hashed.where(duplicate_digests.condition(F.xxhash64("digest"))),
        F.xxhash64("doc_id"),
    )
    is_candidate = candidate_ids.condition(F.xxhash64("doc_id"))
    unique_docs = hashed.where(~is_candidate).selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256"
    )
    return unique_docs.unionByName(
        _group_by_content(normalise_and_hash(texts.where(is_candidate)))
    )
