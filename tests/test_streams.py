import os

from pyspark.sql import functions as F

from tests.oracle import assert_same, spark_rows
from weft.plans import framed, messages
from weft.plans.employees import employee_schema
from weft.streaming import jobs
from weft.streaming.topics import MESSAGE_SCHEMA, read_topic_stream, run_until_caught_up


def _split_source(spark, base):
    """The messages table cut in two halves by offset parity, to arrive one after the other."""
    msgs = spark.read.parquet(os.path.join(base, "messages.parquet"))
    first = msgs.where(F.col("offset") % 2 == 0)
    second = msgs.where(F.col("offset") % 2 == 1)
    return first, second


def test_stream_oracles(spark, sf001):
    assert_same(messages.stream_topic_read(spark, sf001), sf001, messages.STREAM_TOPIC_READ_SQL)
    assert_same(messages.stream_archive(spark, sf001), sf001, messages.STREAM_ARCHIVE_SQL)
    assert_same(messages.stream_ip_upsert(spark, sf001), sf001, messages.STREAM_IP_UPSERT_SQL)
    assert_same(messages.stream_ip_rejects(spark, sf001), sf001, messages.STREAM_IP_REJECTS_SQL)
    assert_same(messages.stream_publish(spark, sf001), sf001, messages.STREAM_PUBLISH_SQL)
    assert_same(messages.stream_ip_upsert_with_retries(spark, sf001), sf001,
                messages.STREAM_IP_UPSERT_WITH_RETRIES_SQL)


def test_odd_tables(spark, odd_dir):
    assert_same(messages.stream_ip_upsert(spark, odd_dir), odd_dir, messages.STREAM_IP_UPSERT_SQL)
    assert_same(messages.stream_ip_rejects(spark, odd_dir), odd_dir, messages.STREAM_IP_REJECTS_SQL)
    assert_same(messages.stream_archive(spark, odd_dir), odd_dir, messages.STREAM_ARCHIVE_SQL)


def test_restart_resumes_without_loss_or_repeat(spark, sf001, scratch):
    source = os.path.join(scratch, "topic")
    first, second = _split_source(spark, sf001)
    first.write.parquet(os.path.join(source, "a"))
    root = os.path.join(scratch, "out")
    ck = os.path.join(scratch, "ck")

    def stream():
        return read_topic_stream(spark, source + "/*", "ip-events")

    run_until_caught_up(jobs.archive_values(stream(), root + "/archive", ck + "/a", 3))
    run_until_caught_up(jobs.upsert_key_ip(stream(), root + "/keyed", ck + "/k"))
    folded = jobs.fold_key_ip(spark, root + "/keyed")
    assert folded is not None
    # The same folder receives the rest of the topic, then both jobs restart.
    second.write.parquet(os.path.join(source, "b"))
    run_until_caught_up(jobs.archive_values(stream(), root + "/archive", ck + "/a", 3))
    run_until_caught_up(jobs.upsert_key_ip(stream(), root + "/keyed", ck + "/k"))
    assert_same(jobs.read_archive(spark, root + "/archive"), sf001, messages.STREAM_ARCHIVE_SQL)
    assert_same(jobs.current_key_ip(spark, root + "/keyed"), sf001, messages.STREAM_IP_UPSERT_SQL)
    assert jobs.fold_key_ip(spark, root + "/keyed") > folded
    assert_same(jobs.current_key_ip(spark, root + "/keyed"), sf001, messages.STREAM_IP_UPSERT_SQL)


def test_replayed_batch_changes_nothing(spark, scratch):
    # Made-up messages: a value with an extra field, a repeated delivery and an empty key.
    rows = [("ip-events", 0, 0, "k", "k,a,b", None), ("ip-events", 0, 1, "k", "k,c", None),
            ("ip-events", 0, 1, "k", "k,c", None), ("ip-events", 0, 2, None, ",x", None)]
    src = os.path.join(scratch, "src")
    spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, value string, "
                                "ts timestamp").write.parquet(src)
    root = os.path.join(scratch, "keyed")
    run_until_caught_up(jobs.upsert_key_ip(read_topic_stream(spark, src, "ip-events"), root, root + "/_ck"))
    before = spark_rows(jobs.current_key_ip(spark, root))
    archive_before = spark_rows(jobs.read_archive(spark, root + "/archive"))
    batch = spark.read.parquet(src).dropDuplicates(["topic", "partition", "offset"])
    jobs.write_key_ip_batch(batch, 0, root)
    assert spark_rows(jobs.current_key_ip(spark, root)) == before == {("k", "c"): 1}
    assert spark_rows(jobs.read_archive(spark, root + "/archive")) == archive_before
    assert sorted(r.value for r in jobs.read_archive(spark, root + "/archive").collect()) == [",x", "k,a,b", "k,c"]
    rejects = [(r.offset, r.reason) for r in spark.read.parquet(root + "/rejects").collect()]
    assert rejects == [(2, "key")]


def test_framed_stream_matches_batch(spark, sf001):
    got = spark_rows(messages.stream_framed_ingest(spark, sf001))
    want = spark_rows(framed.framed_decode(spark, sf001))
    assert got == want


def test_publish_framed(spark, sf0001, scratch):
    target = os.path.join(scratch, "topic")
    msgs = messages.stream_publish_framed(spark, sf0001, target=target, topic="employees-framed")
    back = spark.read.parquet(target)
    assert spark_rows(back.select("key", "value")) == spark_rows(msgs)
    assert all(bytes(r.value)[:5].hex() == "0000000066" for r in back.collect())
    streamed = read_topic_stream(spark, target, "employees-framed", value_type="BINARY")
    out = os.path.join(scratch, "copy")
    run_until_caught_up(jobs.copy_topic(streamed, out + "/data", out + "/ck"))
    assert spark.read.parquet(out + "/data").count() == msgs.count()


def test_publish_then_stream_upsert(spark, sf0001, scratch):
    target = os.path.join(scratch, "topic")
    published = messages.stream_publish(spark, sf0001, target=target, topic="employees")
    messages.stream_publish(spark, sf0001, target=target, topic="employees")
    ids = spark.read.parquet(target).select("partition", "offset")
    assert ids.distinct().count() == ids.count() == 2 * published.count()
    root = os.path.join(scratch, "keyed")
    stream = read_topic_stream(spark, target, "employees")
    run_until_caught_up(jobs.upsert_key_ip(stream, root, root + "/_ck"))
    got = spark_rows(jobs.current_key_ip(spark, root))
    store = spark.read.parquet(os.path.join(sf0001, "employee_store.parquet")).where("emp_name IS NOT NULL")
    want = spark_rows(store.selectExpr("CAST(emp_id AS STRING) AS key",
                                       "element_at(split(emp_name, ','), 1) AS ip")
                      .where("ip <> '' OR ip IS NULL"))
    assert got == want
    schema = employee_schema(spark, sf0001)
    assert schema.fields[0]["name"] == "emp_id"


def test_several_batches_in_one_run(spark, sf001, scratch):
    source = os.path.join(scratch, "topic")
    msgs = spark.read.parquet(os.path.join(sf001, "messages.parquet"))
    for part in range(3):
        msgs.where(F.col("offset") % 3 == part).write.parquet(os.path.join(source, f"f{part}"))
    stream = read_topic_stream(spark, source + "/*", "ip-events", max_files_per_trigger=1)
    root = os.path.join(scratch, "keyed")
    query = jobs.upsert_key_ip(stream, root, root + "/_ck")
    run_until_caught_up(query)
    batches = {r.batch_id for r in spark.read.parquet(root + "/updates").select("batch_id").distinct().collect()}
    assert len(batches) >= 3
    assert_same(jobs.current_key_ip(spark, root), sf001, messages.STREAM_IP_UPSERT_SQL)
    assert_same(jobs.read_archive(spark, root + "/archive").select("value"), sf001, messages.STREAM_ARCHIVE_SQL)


def test_dedup_state_stays_small(spark, sf001, scratch):
    root = os.path.join(scratch, "arch")
    stream = read_topic_stream(spark, sf001, "ip-events", file_glob="messages.parquet")
    run_until_caught_up(jobs.archive_values(stream, root + "/data", root + "/ck", 2))
    state = spark.read.format("statestore").load(root + "/ck")
    sizes = [r.n for r in state.select(F.size("value.groupState.starts").alias("n")).collect()]
    partitions = spark.read.parquet(os.path.join(sf001, "messages.parquet")) \
        .where("topic = 'ip-events'").select("partition").distinct().count()
    assert len(sizes) == partitions and sum(sizes) == partitions


def test_archived_values_keep_line_feeds(spark, scratch):
    # Made-up values that hold line ends of all kinds.
    values = ["1,a\n2,b", "1,c\r\n", "\n", "1,d\r"]
    rows = [("ip-events", 0, k, None, value, None) for k, value in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{scratch}/messages.parquet")
    assert spark_rows(messages.stream_archive(spark, scratch)) == {(value,): 1 for value in values}
