"""The corpus operations applied to stored tables with production settings.

Each function takes ``(spark, base_dir)`` and reads ``<base_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm import exact_dedup, language_model, licenses, mixing, near_dedup, packing, periodic_runs, pieces, quality_classifier, quality_rules, secrets, url_filter
from weft.llm.token_alignment import align_texts
from weft.llm.words import id_remainder, stored
from weft.session import table

#: Verdicts for a host's top-level domain, site or section; of those that fit, the longest decides.
URL_PREFIXES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Words in the host names of advertising, gambling and spam sites.
BLOCKED_HOST_WORDS = ["ads", "adserver", "banner", "bets", "casino", "doubleclick", "lottery", "pills", "poker", "porn", "spam", "tracker", "viagra", "xxx"]


def _joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the fixed-format spans, and all spans."""
    found = secrets.find_secrets(table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    fixed = _joined_spans(F.filter("secrets", lambda s: s["kind"] != "random"))
    return found.select(
        F.col("id").alias("doc_id"),
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(fixed.cast("binary"), 256).alias("base_sha256"),
        _joined_spans(F.col("secrets")).alias("spans"),
        count("random").alias("n_random"),
    )


def duplicate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which copy of its text stays, found through a new digest index."""
    docs = table(spark, base_dir, "documents")
    return exact_dedup.duplicate_report(docs, exact_dedup.new_index(docs)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens; one row for each piece, with a checksum of its ids."""
    return packing.pack_documents(table(spark, base_dir, "documents")).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """License statements in every document: places of the fixed phrases, and the labels of all rules."""
    labels = lambda array: F.array_sort(F.array_distinct(F.transform(array, lambda x: x["label"])))
    starts = F.transform("places", lambda p: p["first"])
    return licenses.scan_licenses(table(spark, base_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(labels(F.col("places")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels(F.col("places")), labels(F.col("detections")))), ",").alias("labels"),
        "score",
    )


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of every page's URL by site prefixes, then by words in the host name."""
    rules = [url_filter.prefix_rule(rule, verdict) for rule, verdict in URL_PREFIXES.items()]
    rules += [rule for word in BLOCKED_HOST_WORDS for rule in url_filter.host_word_rules(word)]
    return url_filter.judge_urls(table(spark, base_dir, "pages"), rules).withColumnRenamed("id", "page_id")


def quality_rules_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document, the fixed length and repetition limits, and the learned rules' verdict."""
    statistics = stored(quality_rules.text_statistics(table(spark, base_dir, "documents")), "text-statistics")
    rules = quality_rules.fit_rules(statistics, table(spark, base_dir, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rule = quality_rules.decision_list(rules, quality_rules.features())
    return statistics.select(
        F.col("id").alias("doc_id"),
        *quality_rules.COUNTS[:5],
        failed.alias("base_failed"),
        (~failed & rule.isNull()).alias("kept"),
        rule.alias("rule"),
    )


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document by a classifier that a third of the documents is held out from."""
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    model = quality_classifier.fit_classifier(docs, labels.where(id_remainder("doc_id", 3) != 1))
    return quality_classifier.score_documents(docs, model).select(
        F.col("id").alias("doc_id"),
        (id_remainder("id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to; the one with the smallest id stays."""
    return near_dedup.near_duplicates(table(spark, base_dir, "documents")).select(
        F.col("id").alias("doc_id"), "class_id", "class_size", (F.col("id") == F.col("class_id")).alias("kept"), "n_words"
    )


def mixture_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampling probability of every document by source, language and topic, and whether it is drawn."""
    return mixing.mix_report(table(spark, base_dir, "documents"), ("source", "lang")).select(
        F.col("id").alias("doc_id"), F.col("dim0").alias("source"), F.col("dim1").alias("lang"), "topic", "n_tokens", "probability", "kept"
    )


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document under models learned from four fifths of them."""
    docs = table(spark, base_dir, "documents")
    return language_model.score_texts(docs, id_remainder("doc_id", 5) != 1).select(
        F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: the longest one, and digests of all runs and of the text without its repetitions."""
    longest = F.element_at(F.array_sort("runs", _longer_first), 1)
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = periodic_runs.periodic_runs(docs)
    return found.select("*", F.when(F.size("runs") > 0, longest).alias("longest")).select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def _longer_first(a: Column, b: Column) -> Column:
    key = lambda r: F.struct(-r["length"], r["start"], r["period"])
    return F.when(key(a) < key(b), -1).when(key(a) > key(b), 1).otherwise(0)


def piece_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as SentencePiece ids and decoded again: digests of both, and a checksum of the byte spans."""
    encoded = pieces.encode_texts(table(spark, base_dir, "documents"))
    spans = encoded.withColumn("spans_crc32", F.crc32(F.concat("starts", "ends"))).drop("starts", "ends")
    return pieces.decode_texts(spans).select(
        F.col("id").alias("doc_id"),
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        "spans_crc32",
    )


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary meet in every document, with a digest of their groups."""
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups.cast("binary"), 256))
    return align_texts(table(spark, base_dir, "documents"), digest).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
