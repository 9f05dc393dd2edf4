"""Turns the table of raw documents into packed training sequences.

Five stages, each a function ``(spark, docs, base_dir)`` that works on what its
predecessor kept: drop documents of poor quality, drop exact copies, keep one
document of each group of near-duplicates, sample the sources to their target
weights, and pack the rest into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.llm import exact_dedup, mixing, near_dedup, packing, quality_classifier
from weft.llm.words import stored
from weft.session import table


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop what the quality classifier, fitted to the table ``labels``, rejects."""
    return quality_classifier.keep_good(docs, quality_classifier.fit_classifier(docs, table(spark, base_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each text, found through a new digest index."""
    return exact_dedup.drop_duplicates(docs, exact_dedup.new_index(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get their target shares of tokens."""
    return mixing.sample_mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 1024; one row for each piece of a document."""
    return packing.pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``<base_dir>/documents.parquet``; each result is written to the shared work folder."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
