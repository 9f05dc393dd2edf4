"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. New rows are reduced to
one per digest, anti-joined with the index by a sort-merge join that reads the
index in place, and the digests that are new are appended. Later batches are
therefore compared with everything seen before without shuffling it again.

Texts are equal when identical after lower-casing A-Z only; a null text equals
the empty one. Of equal texts in a batch the row with the largest id stays; a
text that an earlier batch holds has no row that stays. Rows that repeat both
id and text count as one document.

A batch has a name. If its work fails after its digests were added, run it again
under the same name: the rows that stay are the same as the first time.
"""

from __future__ import annotations

import uuid
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.words import stored
from weft.session import new_work_path

#: The least number of buckets of a new index, and the number of documents for which each further one is added.
LEAST_BUCKETS, BUCKET_DOCUMENTS = 64, 4_000_000


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text, as 32 bytes."""
    filled = F.coalesce(text, F.lit(""))
    # lower() is much faster and does the same where every character is one byte.
    normalised = F.when(F.length(filled) == F.octet_length(filled), F.lower(filled)).otherwise(
        F.translate(filled, ascii_uppercase, ascii_lowercase)
    )
    return F.unhex(F.sha2(normalised.cast("binary"), 256))


class DigestIndex:
    """Digests of all texts seen so far: ``digest``, ``keep_id``, ``group_size`` and the ``batch`` that added them."""

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = LEAST_BUCKETS):
        """Open the index stored at ``path``, or start one there. ``buckets`` is fixed when the index is started."""
        self.spark = spark
        self.buckets = buckets
        self.name = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.name} (digest BINARY, keep_id {id_type}, group_size BIGINT, batch STRING) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
        )

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Those rows whose ``digest`` the index lacks."""
        known = self.table().select("digest")
        return rows.join(known.hint("merge"), "digest", "left_anti")

    def add(self, groups: DataFrame, batch: str | None = None) -> str:
        """Append the groups (``digest``, ``keep_id``, ``group_size``) that are new; returns the name of this batch, a fresh one by default."""
        batch = batch or uuid.uuid4().hex
        (
            self.unseen(groups)
            .select("digest", "keep_id", "group_size", F.lit(batch).alias("batch"))
            .repartition(self.buckets, "digest")
            .write.insertInto(self.name)
        )
        return batch


def new_index(docs: DataFrame, id_column: str = "doc_id") -> DigestIndex:
    """An empty index in a fresh folder of the shared work folder, with buckets for as many documents as ``docs`` has."""
    spark = docs.sparkSession
    buckets = max(LEAST_BUCKETS, -(-docs.count() // BUCKET_DOCUMENTS))
    return DigestIndex(spark, new_work_path(spark, "digests"), docs.schema[id_column].dataType.simpleString(), buckets)


def _documents(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``digest``, ``id`` and how many ``rows`` repeat both."""
    documents = docs.select(docs[id_column].alias("id"), text_digest(docs[text_column]).alias("digest"))
    return documents.groupBy("digest", "id").agg(F.count(F.lit(1)).alias("rows"))


def _groups(documents: DataFrame) -> DataFrame:
    return documents.groupBy("digest").agg(F.max("id").alias("keep_id"), F.sum("rows").alias("group_size"))


def duplicate_report(docs: DataFrame, index: DigestIndex, id_column: str = "doc_id", text_column: str = "text", batch: str | None = None) -> DataFrame:
    """Add a batch to the index and tell for each document which id stays.

    Returns ``id``, ``keep_id``, ``group_size`` (rows with that text in the
    batch that first held it), ``kept`` and ``digest``.
    """
    documents = _documents(docs, id_column, text_column)
    batch = index.add(_groups(documents), batch)
    return documents.join(index.table().hint("merge"), "digest").select(
        "id",
        "keep_id",
        "group_size",
        ((F.col("batch") == batch) & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "digest",
    )


def drop_duplicates(docs: DataFrame, index: DigestIndex, id_column: str = "doc_id", text_column: str = "text", batch: str | None = None) -> DataFrame:
    """The rows of a batch that stay, with all their columns; their digests join the index.

    Only digests and ids are compared with the index. Then one shuffle carries
    the texts, after each task has reduced its own copies, and meets the digests
    that the batch added.
    """
    batch = index.add(_groups(_documents(docs, id_column, text_column)), batch)
    added = stored(index.table().where(F.col("batch") == batch).select("digest"), "added-digests")
    whole = F.struct(*[docs[c] for c in docs.columns])
    rows = docs.select(text_digest(docs[text_column]).alias("digest"), docs[id_column].alias("id"), whole.alias("row"))
    survivors = rows.groupBy("digest").agg(F.max_by("row", F.struct("id")).alias("row"))
    return survivors.join(added.hint("merge"), "digest").select("row.*")
