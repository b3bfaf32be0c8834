"""Shared helpers for document comparison: keys, ordering and exact duplicate detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callaudit.operators.keyed import skew_join
from callaudit.session import materialize_parquet

_MAX_RANK = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def id_column() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_column() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def digest(value: Column) -> Column:
    """Return SHA-256 truncated to 128 bits. Non-nullable, so joins do not recompute it for a null check."""
    return F.coalesce(F.unhex(F.substring(F.sha2(value, 256), 1, 32)), F.lit(b""))


def document_key(text_digest: Column | None = None) -> Column:
    """Build a hash key from `doc_id` and `text`."""
    text_digest = digest(text_column()) if text_digest is None else text_digest
    return digest(F.concat_ws(":", F.hex(text_digest), id_column()))


def settle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage with eager shuffle file cleanup enabled."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_parquet(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class Corpus:
    """The distinct documents in a DataFrame, with exact duplicates mapped to their first occurrence.

    A document is a (`doc_id`, `text`) pair identified by `key`, so duplicate rows count as one
    document. Its `rank` is its ID; documents with a null ID tie for the last rank.

    `catalog` has one narrow row per document, including the `first_key` and `first_rank` of the first
    document with the same text. Within a query, all joins to the texts reuse a single shuffle.
    """

    def __init__(self, docs: DataFrame):
        self._texts = docs.select(
            document_key().alias("key"), text_column()
        ).dropDuplicates(["key"])

        text = text_column()
        metadata = docs.select(
            id_column(),
            digest(text).alias("digest"),
            F.octet_length(text).alias("n_bytes"),
        )
        metadata = settle(
            metadata.distinct().withColumns(
                {
                    "key": document_key(F.col("digest")),
                    "rank": F.coalesce("doc_id", F.lit(_MAX_RANK)),
                }
            )
        )
        first_occurrences = metadata.groupBy("digest").agg(
            F.min(F.struct("rank", "key")).alias("first")
        )
        self.catalog = settle(
            skew_join(metadata, first_occurrences, ["digest"]).selectExpr(
                "key",
                "doc_id",
                "rank",
                "first.key AS first_key",
                "first.rank AS first_rank",
            )
        )
        self.n_bytes = metadata.agg(F.sum("n_bytes")).first()[0] or 0

    def with_texts(self, rows: DataFrame) -> DataFrame:
        """Add the `text` column by joining on the document `key`."""
        return rows.join(self._texts, "key")

    def originals(self) -> DataFrame:
        """Return the `key`, `rank` and `text` of the first document for each distinct text."""
        return self.with_texts(
            self.catalog.filter("key = first_key").select("key", "rank")
        )
