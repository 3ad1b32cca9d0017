"""Apply per-document decisions while preserving all other columns.

Decisions are computed on narrow rows and joined back on a composite key: the document id and a hash of
the text. Null ids therefore join like any other, and rows with duplicate ids get separate decisions
unless their texts are also equal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from shelfledger.operators.joins import Lookup, lookup_join, prepare_lookup


def document_key() -> Column:
    """Build the join key column ``key``, which sorts by document id."""
    return struct(
        col("doc_id").alias("doc_id"), F.hash("text").alias("text_hash")
    ).alias("key")


def max_rows_per_id(docs: DataFrame) -> int:
    """Return the maximum row count for any id, including null, without reading the text column."""
    return docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 0


def wrap_documents(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest each document in a ``row`` struct to avoid name collisions with intermediate columns."""
    return docs.select(struct("*").alias("row"), *extra_cols)


def unwrap_documents(rows: DataFrame, **updates: Column) -> DataFrame:
    """Reverse :func:`wrap_documents`, adding or replacing the columns in ``updates``."""
    row = col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def with_decisions(docs: DataFrame, decisions: Lookup) -> DataFrame:
    """Join the output of :func:`wrap_documents` to ``decisions``, which must have at most one row per ``key``.

    Texts are shuffled only if the measured size of the decisions is too large to broadcast. In that case, hot
    keys should be precomputed from narrow rows; otherwise detecting them takes an extra scan of the texts.
    """
    return lookup_join(wrap_documents(docs, document_key()), decisions, ["key"])


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop documents whose ``key`` has ``kept`` set to false in ``decisions``, which has a row per document."""
    rejected = prepare_lookup(
        decisions.filter("NOT kept").select("key", "kept").distinct()
    )
    return unwrap_documents(
        with_decisions(docs, rejected.for_rows_like(decisions, ["key"])).filter(
            "kept IS NULL"
        )
    )
