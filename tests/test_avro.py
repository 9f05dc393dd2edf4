import json
import os
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, spark_rows
from weft.functions import avro_schema
from weft.functions.avro_encode import avro_json, encode_record, frame_header_hex
from weft.plans import avro_records, framed
from weft.plans.employees import employee_schema
from weft.sources.avro_files import read_avro_files, write_avro_files

ROUND_TRIP_SQL = """
SELECT emp_id::INTEGER AS emp_id, emp_name, emp_country, bonus, subordinates, departments
FROM employee_records
"""

EMP_DDL = ("emp_id int, emp_name string, emp_country string, bonus bigint, "
           "subordinates map<string,string>, departments array<string>")


def _java(spark):
    return spark._jvm.org.apache.avro


def _jschema(spark, text):
    return _java(spark).Schema.Parser().parse(text)


def _java_json(spark, payload: bytes, writer_text: str, reader_text: str):
    """Decode with the Avro Java library; return Avro JSON text or None when it fails."""
    avro = _java(spark)
    writer, reader = _jschema(spark, writer_text), _jschema(spark, reader_text)
    try:
        dec = avro.io.DecoderFactory.get().binaryDecoder(bytearray(payload), None)
        rec = avro.generic.GenericDatumReader(writer, reader).read(None, dec)
        if not dec.isEnd():
            return None
    except Exception:
        return None
    out = spark._jvm.java.io.ByteArrayOutputStream()
    enc = avro.io.EncoderFactory.get().jsonEncoder(reader, out)
    avro.generic.GenericDatumWriter(reader).write(rec, enc)
    enc.flush()
    return out.toString("UTF-8")


def _canon_json(text):
    def norm(v):
        if isinstance(v, dict):
            return {k: norm(x) for k, x in v.items()}
        if isinstance(v, list):
            return [norm(x) for x in v]
        return v
    return json.dumps(norm(json.loads(text)), sort_keys=True)


def test_known_vectors(spark, sf0001):
    schema = employee_schema(spark, sf0001)
    df = spark.createDataFrame([(7, "Ab", "QX", None, None, None),
                                (1, "Maverick", "DE", None, None, None),
                                (1, "Maverick", "DE", 100, None, None),
                                (1, "Maverick", "DE", 100, {"a": "b"}, ["x"])], EMP_DDL)
    got = [r[0] for r in df.select(F.lower(F.hex(encode_record(schema)))).collect()]
    assert got == ["0e044162045158000000", "02104d6176657269636b044445000000",
                   "02104d6176657269636b04444502c8010000",
                   "02104d6176657269636b04444502c801020202610262000202027800"]
    assert frame_header_hex(102) == "0000000066"


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_payload_round_trip(spark, base_name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], base_name)
    schema = employee_schema(spark, base)
    payloads = avro_records.avro_encode_records(spark, base)
    assert_same(avro_records.decode_payloads(payloads, schema), base, ROUND_TRIP_SQL)


def test_payloads_read_by_avro_library(spark, sf0001):
    text = avro_schema.registry_schema_json(
        spark.read.parquet(os.path.join(sf0001, "schema_versions.parquet")), 102)
    schema = avro_schema.parse(text)
    records = spark.read.parquet(os.path.join(sf0001, "employee_records.parquet"))
    rows = records.select(encode_record(schema).alias("p"), avro_json(schema).alias("j")).collect()
    for r in rows:
        java = _java_json(spark, bytes(r.p), text, text)
        assert java is not None
        assert _canon_json(java) == _canon_json(r.j)


def test_decode_rejects_bad_payload(spark, sf0001):
    schema = employee_schema(spark, sf0001)
    bad = spark.createDataFrame([(bytearray(bytes.fromhex("0e0441620451580000")),)], "payload binary")
    with pytest.raises(Exception):
        avro_records.decode_payloads(bad, schema).collect()
    extra = spark.createDataFrame([(bytearray(bytes.fromhex("0e04416204515800000000")),)], "payload binary")
    with pytest.raises(Exception):
        avro_records.decode_payloads(extra, schema).collect()


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_framed_against_avro_library(spark, base_name):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], base_name)
    schemas = {r.schema_id: r.schema_json for r in
               spark.read.parquet(os.path.join(sf001, "schema_versions.parquet")).collect()}
    reader_text = schemas[102]
    reader = avro_schema.parse(reader_text)
    msgs = spark.read.parquet(os.path.join(sf001, "framed_messages.parquet")).collect()
    expected_json, expected_reason = {}, {}
    for m in msgs:
        p = None if m.payload is None else bytes(m.payload)
        if p is None:
            expected_reason[m.msg_id] = "null"
        elif len(p) < 5 or p[0] != 0:
            expected_reason[m.msg_id] = "magic"
        else:
            sid = int.from_bytes(p[1:5], "big", signed=True)
            if sid not in schemas:
                expected_reason[m.msg_id] = "unknown_schema"
            elif not avro_schema.can_read(reader, avro_schema.parse(schemas[sid]))[0]:
                expected_reason[m.msg_id] = "incompatible"
            else:
                j = _java_json(spark, p[5:], schemas[sid], reader_text)
                if j is None:
                    expected_reason[m.msg_id] = "corrupt"
                else:
                    expected_json[m.msg_id] = _canon_json(j)
    got_json = {r.msg_id: _canon_json(r.json) for r in framed.framed_to_json(spark, sf001).collect()}
    assert got_json == expected_json
    got_reason = {r.msg_id: r.reason for r in framed.framed_reject_report(spark, sf001).collect()}
    assert got_reason == expected_reason
    assert set(expected_reason.values()) >= {"null", "unknown_schema", "incompatible", "corrupt"}
    decoded = framed.framed_decode(spark, sf001)
    assert decoded.count() == len(expected_json)
    upgraded = framed.framed_upgrade(spark, sf001).collect()
    for r in upgraded:
        body = bytes(r.message)
        assert body[:5].hex() == "0000000066"
        assert _canon_json(_java_json(spark, body[5:], reader_text, reader_text)) == expected_json[r.msg_id]


def test_schema_audit_verdicts(spark, sf001):
    schemas = {r.schema_id: r.schema_json for r in
               spark.read.parquet(os.path.join(sf001, "schema_versions.parquet")).collect()}
    compat = _java(spark).SchemaCompatibility
    reader = _jschema(spark, schemas[102])
    java_verdict = {}
    for sid, text in schemas.items():
        res = compat.checkReaderWriterCompatibility(reader, _jschema(spark, text))
        java_verdict[sid] = res.getType().toString() == "COMPATIBLE"
    got = {r.schema_id: (r.messages, r.compatible) for r in framed.schema_audit(spark, sf001).collect()}
    assert got[101][1] is True and got[104][1] is False
    for sid, (_, verdict) in got.items():
        assert verdict == java_verdict.get(sid)
    from tests.oracle import duck_rows
    want = duck_rows(sf001, framed.SCHEMA_AUDIT_COUNTS_SQL)
    assert sorted((k, v[0]) for k, v in got.items()) == sorted(want.elements())


def test_incompatible_without_default(spark):
    reader = avro_schema.parse({"type": "record", "name": "R", "fields": [
        {"name": "a", "type": "int"}, {"name": "b", "type": "string"}]})
    writer = avro_schema.parse({"type": "record", "name": "R", "fields": [{"name": "a", "type": "int"}]})
    assert not avro_schema.can_read(reader, writer)[0]
    assert avro_schema.can_read(writer, reader)[0]


def test_json_to_avro(spark, sf001, scratch):
    schema = employee_schema(spark, sf001)
    records = spark.read.parquet(os.path.join(sf001, "employee_records.parquet"))
    texts = records.select("emp_id", avro_json(schema).alias("json"))
    got = spark_rows(avro_records.json_to_avro(texts, schema))
    want = spark_rows(avro_records.avro_encode_records(spark, sf001))
    assert got == want
    bad = spark.createDataFrame([
        (1, '{"emp_id":1,"emp_name":"a","emp_country":"DE","bonus":100,"subordinates":null,"departments":null}'),
        (2, '{"emp_name":"a","emp_country":"DE","bonus":null,"subordinates":null,"departments":null}'),
        (3, '{"emp_id":3,"emp_name":"a","emp_country":"DE","bonus":{"long":5},"subordinates":null,"departments":null}'),
        (4, 'not json'),
        (5, '{"emp_id":5,"emp_name":7,"emp_country":"DE","bonus":null,"subordinates":null,"departments":null}'),
        (6, '{"emp_id":6,"emp_name":"a","emp_country":"DE","bonus":{"long":"9"},"subordinates":null,'
            '"departments":null}'),
    ], "emp_id long, json string")
    out = os.path.join(scratch, "rejected")
    ok = avro_records.json_to_avro(bad, schema, rejects=out).collect()
    assert [r.emp_id for r in ok] == [3]
    assert bytes(ok[0].payload).hex() == "060261044445020a0000"
    assert sorted(r.emp_id for r in spark.read.parquet(out).collect()) == [1, 2, 4, 5, 6]


def test_avro_to_json(spark, sf0001):
    schema = employee_schema(spark, sf0001)
    payloads = avro_records.avro_encode_records(spark, sf0001)
    got = {r.emp_id: _canon_json(r.json) for r in avro_records.payloads_to_json(payloads, schema).collect()}
    records = spark.read.parquet(os.path.join(sf0001, "employee_records.parquet"))
    want = {r.emp_id: _canon_json(r.j) for r in records.select("emp_id", avro_json(schema).alias("j")).collect()}
    assert got == want


def test_container_files(spark, sf001, scratch):
    text = avro_schema.registry_schema_json(
        spark.read.parquet(os.path.join(sf001, "schema_versions.parquet")), 102)
    path = os.path.join(scratch, "avro")
    back = avro_records.avro_file_export(spark, sf001, output=path)
    assert_same(back, sf001, ROUND_TRIP_SQL)
    files = [f for f in os.listdir(path) if f.endswith(".avro")]
    assert files and not [f for f in os.listdir(path) if f.startswith("_staging")]
    avro = _java(spark)
    total = 0
    for f in files:
        reader = avro.file.DataFileReader(spark._jvm.java.io.File(os.path.join(path, f)),
                                          avro.generic.GenericDatumReader())
        assert reader.getMetaString("avro.codec") in (None, "null")
        while reader.hasNext():
            reader.next()
            total += 1
        reader.close()
    assert total == spark.read.parquet(os.path.join(sf001, "employee_records.parquet")).count()
    grade = avro_records.grade_schema_text(spark, sf001)
    ingested = avro_records.avro_file_ingest(spark, path, grade)
    assert_same(ingested.drop("grade"), sf001, ROUND_TRIP_SQL)
    assert ingested.where(F.col("grade").isNotNull()).count() == 0
    with pytest.raises(Exception):
        write_avro_files(spark.createDataFrame([(b"\x00",)], "record binary"), path, text)


def test_split_reading_and_distinct_records(spark, scratch):
    text = json.dumps({"type": "record", "name": "R", "fields": [
        {"name": "k", "type": "long"}, {"name": "s", "type": ["null", "string"], "default": None}]})
    schema = avro_schema.parse(text)
    n = 20000
    df = spark.range(n).select(F.col("id").alias("k"), F.concat(F.lit("v"), F.col("id")).alias("s"))
    path = os.path.join(scratch, "big")
    write_avro_files(df.coalesce(1).select(encode_record(schema).alias("record")), path, text)
    back = spark.read.format("avro_container").option("splitBytes", "20000").load(path)
    assert back.rdd.getNumPartitions() > 3
    rows = back.collect()
    assert len(rows) == n and len({r.k for r in rows}) == n
    assert all(r.s == f"v{r.k}" for r in rows)


def test_read_files_written_by_avro_library(spark, scratch):
    text = json.dumps({"type": "record", "name": "R", "fields": [
        {"name": "k", "type": "int"}, {"name": "tags", "type": {"type": "array", "items": "string"}}]})
    avro = _java(spark)
    js = _jschema(spark, text)
    path = os.path.join(scratch, "java")
    os.makedirs(path)
    writer = avro.file.DataFileWriter(avro.generic.GenericDatumWriter(js))
    writer.setSyncInterval(64)
    writer.create(js, spark._jvm.java.io.File(os.path.join(path, "part-0.avro")))
    for i in range(300):
        rec = avro.generic.GenericData.Record(js)
        rec.put("k", i)
        lst = spark._jvm.java.util.ArrayList()
        for t in range(i % 3):
            lst.add(f"t{t}")
        rec.put("tags", lst)
        writer.append(rec)
    writer.close()
    back = read_avro_files(spark, path).collect()
    assert sorted((r.k, tuple(r.tags)) for r in back) == [(i, tuple(f"t{t}" for t in range(i % 3)))
                                                          for i in range(300)]


def test_compressed_files_and_logical_types(spark, scratch):
    text = json.dumps({"type": "record", "name": "R", "fields": [
        {"name": "k", "type": "int"},
        {"name": "amount", "type": ["null", {"type": "bytes", "logicalType": "decimal", "precision": 21, "scale": 2}]},
        {"name": "day", "type": {"type": "int", "logicalType": "date"}},
        {"name": "at", "type": {"type": "long", "logicalType": "timestamp-micros"}},
        {"name": "ms", "type": {"type": "long", "logicalType": "timestamp-millis"}}]})
    avro = _java(spark)
    js = _jschema(spark, text)
    path = os.path.join(scratch, "java")
    os.makedirs(path)
    codecs = ["null", "deflate", "snappy", "bzip2", "zstandard"]
    for n, codec in enumerate(codecs):
        writer = avro.file.DataFileWriter(avro.generic.GenericDatumWriter(js))
        writer.setCodec(avro.file.CodecFactory.fromString(codec))
        writer.setSyncInterval(64)
        writer.create(js, spark._jvm.java.io.File(os.path.join(path, f"part-{n}.avro")))
        for i in range(-20, 20):
            rec = avro.generic.GenericData.Record(js)
            rec.put("k", 100 * n + i)
            raw = (i * 10**15 + 5).to_bytes(9, "big", signed=True)
            rec.put("amount", spark._jvm.java.nio.ByteBuffer.wrap(raw) if i else None)
            rec.put("day", i)
            rec.put("at", spark._jvm.java.lang.Long(i * 86_400_000_000 + 1))
            rec.put("ms", spark._jvm.java.lang.Long(i * 1000 + 7))
            writer.append(rec)
        writer.close()
    want = {(100 * n + i, Decimal(i * 10**15 + 5).scaleb(-2) if i else None, date(1970, 1, 1) + timedelta(i),
             i * 86_400_000_000 + 1, i * 1_000_000 + 7000) for n in range(len(codecs)) for i in range(-20, 20)}

    def rows(df):
        return {tuple(r) for r in df.select("k", "amount", "day", F.unix_micros("at"), F.unix_micros("ms")).collect()}

    loaded = avro_records.load_avro_archive(spark, path)
    assert loaded.count() == len(want) and rows(loaded) == want
    # Written again under every codec, into one folder.
    schema, again = avro_schema.parse(text), os.path.join(scratch, "again")
    for n, codec in enumerate([*codecs, "xz"]):
        part = loaded.where(F.floor((F.col("k") + 50) / 100) == n).select(encode_record(schema).alias("record"))
        write_avro_files(part, again, text, append=True, codec=codec)
    back = avro_records.load_avro_archive(spark, again)
    assert back.count() == len(want) and rows(back) == want
    with pytest.raises(Exception, match="already holds"):
        write_avro_files(part, again, text)
    assert back.count() == len(want)


def test_container_files_at_file_uri(spark, sf0001, scratch):
    path = "file:" + os.path.join(scratch, "uri")
    back = avro_records.avro_file_export(spark, sf0001, output=path)
    assert back.count() == spark.read.parquet(os.path.join(sf0001, "employee_records.parquet")).count()
    assert [f for f in os.listdir(os.path.join(scratch, "uri")) if f.endswith(".avro")]


def test_unusable_registry_entry(spark, sf0001):
    from weft.operators.framing import decode_frames
    schema = employee_schema(spark, sf0001)
    # Made-up registry: id 7 holds text that is not a schema.
    registry_df = spark.createDataFrame([(7, "{not json")], "schema_id int, schema_json string")
    msgs = spark.createDataFrame([(1, bytearray(bytes.fromhex("0000000007") + b"\x02")), (2, None)],
                                 "msg_id bigint, payload binary")
    got = {r.msg_id: (r.schema_id, r.reason) for r in decode_frames(msgs, registry_df, schema).collect()}
    assert got == {1: (7, "incompatible"), 2: (None, "null")}
