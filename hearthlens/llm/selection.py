"""Filter or replicate documents according to an operator's output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.llm.sieve import BloomFilter
from hearthlens.workspace import materialize


def _wrap_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Nest each row in a struct alongside its id and text digest to avoid column name collisions."""
    return docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        F.md5(docs[text_col]).alias("digest"),
        F.struct("*").alias("row"),
    )


def filter_documents(
    docs: DataFrame,
    decisions: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the full rows of ``docs``, excluding those rejected by ``decisions`` (``doc_id``, ``kept``).

    Only documents that might be dropped are shuffled. An id with multiple decisions, as happens with duplicate rows,
    keeps one row per distinct text if any decision keeps it. Rows with a null id are dropped.
    """
    decisions_by_id = decisions.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("verdicts")
    )
    flagged_ids = materialize(
        decisions_by_id.where("verdicts > 1 OR NOT kept").drop("verdicts")
    )
    docs_with_id = docs.where(docs[id_col].isNotNull())
    maybe_flagged = BloomFilter(flagged_ids, F.xxhash64("doc_id")).condition(
        F.xxhash64(docs_with_id[id_col].cast("long"))
    )
    joined = _wrap_rows(docs_with_id.where(maybe_flagged), id_col, text_col).join(
        flagged_ids, "doc_id", "left"
    )
    retained = materialize(joined.where("kept IS NOT FALSE"))
    deduplicated = retained.where("kept").dropDuplicates(["doc_id", "digest"])
    return docs_with_id.where(~maybe_flagged).union(
        retained.where("kept IS NULL").union(deduplicated).select("row.*")
    )


def repeat_documents(
    docs: DataFrame, counts: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Replicate each full row of ``docs`` the number of times given in ``counts`` (``doc_id``, ``copies``).

    ``counts`` has one row per row of ``docs``. An id's copies are split evenly among the rows with that id. Rows
    with a null id or no count are dropped.
    """
    totals = counts.groupBy("doc_id").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("rows")
    )
    wrapped = docs.select(
        docs[id_col].cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    with_copies = wrapped.join(totals.where("copies > 0"), "doc_id").selectExpr(
        "row",
        "(copies + rows - row_number() OVER (PARTITION BY doc_id ORDER BY doc_id)) DIV rows AS copies",
    )
    return with_copies.selectExpr(
        "row", "explode(array_repeat(0, int(copies)))"
    ).select("row.*")
