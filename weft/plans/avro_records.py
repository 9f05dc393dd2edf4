"""Employee records as bare Avro binary, Avro JSON and Avro container files.

All encodings use the Employee schema registered as id 102 in
``schema_versions``: ``emp_id`` int, ``emp_name`` and ``emp_country``
strings, then ``bonus`` long, ``subordinates`` map and ``departments``
array, each optional (a ``[null, T]`` union with default null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.functions import avro_decode
from weft.functions.avro_encode import avro_json, encode_record
from weft.functions.avro_schema import Schema, nullable_branch, spark_type, type_name
from weft.operators.records import evaluate_once
from weft.plans.employees import EMPLOYEE_SCHEMA_ID, EMPLOYEE_WITH_GRADE_SCHEMA_ID, employee_schema
from weft.session import new_work_path, output_path, table
from weft.sinks import files
from weft.sources.avro_files import read_avro_files, write_avro_files

EMPLOYEE_FIELDS = ["emp_id", "emp_name", "emp_country", "bonus", "subordinates", "departments"]

AVRO_FILE_EXPORT_SQL = """
SELECT emp_id::INTEGER AS emp_id, emp_name, emp_country, bonus, subordinates, departments
FROM employee_records
"""

AVRO_FILE_INGEST_SQL = """
SELECT emp_id::INTEGER AS emp_id, emp_name, emp_country, bonus, subordinates, departments,
       NULL::VARCHAR AS grade
FROM employee_records
"""


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "employee_records")


def avro_encode_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(emp_id, payload)``: every record as bare Avro binary under the Employee schema."""
    schema = employee_schema(spark, base_dir)
    return _records(spark, base_dir).select("emp_id", encode_record(schema).alias("payload"))


def decode_payloads(payloads: DataFrame, schema: Schema, column: str = "payload") -> DataFrame:
    """Typed Employee columns decoded from bare Avro payloads.

    A payload that does not decode exactly (bytes missing or left over)
    fails the job.
    """
    rec = avro_decode.decode(F.col(column), schema, fail_on_error=True)
    return payloads.select(rec.alias("_rec")).select(
        *[F.col(f"_rec.{f['name']}").alias(f["name"]) for f in schema.fields])


def payloads_to_json(payloads: DataFrame, schema: Schema, key: str = "emp_id",
                     column: str = "payload") -> DataFrame:
    """``(key, json)``: Avro payloads rendered as Avro JSON (explicit nulls, tagged unions)."""
    rec = avro_decode.decode(F.col(column), schema, fail_on_error=True)
    decoded = payloads.select(key, rec.alias("_rec"))
    cols = {f["name"]: F.col(f"_rec.{f['name']}") for f in schema.fields}
    return decoded.select(key, avro_json(schema, cols).alias("json"))


def _json_read_type(node) -> T.DataType:
    """Spark type that reads the Avro JSON form of ``node`` (unions as branch structs)."""
    nb = nullable_branch(node)
    if nb is not None and nb[1] is not None:
        inner = nb[0]
        branch = inner if isinstance(inner, str) else inner.get("name", type_name(inner))
        return T.StructType([T.StructField(branch, _json_read_type(inner))])
    if nb is not None:
        return _json_read_type(nb[0])
    t = type_name(node)
    if t == "array":
        return T.ArrayType(_json_read_type(node["items"]))
    if t == "map":
        return T.MapType(T.StringType(), _json_read_type(node["values"]))
    if t == "record":
        return T.StructType([T.StructField(f["name"], _json_read_type(f["type"]))
                             for f in node["fields"]])
    if t in ("bytes", "fixed"):
        return T.StringType()
    return spark_type(node)


def _json_checks(node, c, path: str):
    """(valid, value) for a parsed Avro JSON value under ``node``."""
    nb = nullable_branch(node)
    if nb is not None and nb[1] is not None:
        inner = nb[0]
        branch = inner if isinstance(inner, str) else inner.get("name", type_name(inner))
        inner_ok, inner_val = _json_checks(inner, c.getField(branch), path)
        ok = c.isNull() | (c.getField(branch).isNotNull() & inner_ok)
        return ok, F.when(c.isNotNull(), inner_val)
    t = type_name(node)
    if t in ("bytes", "fixed"):
        return c.isNotNull(), F.encode(c, "ISO-8859-1")
    if t in ("array", "map", "record"):
        return c.isNotNull(), c
    return c.isNotNull(), c


# JSON value kinds (as named by ``schema_of_variant``) accepted for each Avro primitive.
_JSON_KINDS = {
    "string": "STRING",
    "bytes": "STRING",
    "int": "(TINYINT|SMALLINT|INT|BIGINT)",
    "long": "(TINYINT|SMALLINT|INT|BIGINT)",
    "float": "(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)",
    "double": "(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)",
    "boolean": "BOOLEAN",
}


def _kind_check(node, parsed, path: str):
    """Whether the JSON value at ``path`` has the kind the Avro primitive needs.

    ``from_json`` turns a number into text for a string field; Avro JSON
    does not, so primitive fields are checked on the parsed variant. Returns
    None for types checked by ``from_json`` alone.
    """
    nb = nullable_branch(node)
    if nb is not None and nb[1] is not None:
        inner = nb[0]
        branch = inner if isinstance(inner, str) else inner.get("name", type_name(inner))
        inner_path = f"{path}['{branch}']"
        check = _kind_check(inner, parsed, inner_path)
        if check is None:
            return None
        present = F.try_variant_get(parsed, inner_path, "variant").isNotNull()
        return ~present | check
    t = type_name(node)
    if t in ("array", "map"):
        item = type_name(node["items" if t == "array" else "values"])
        if item not in _JSON_KINDS:
            return None
        whole = F.try_variant_get(parsed, path, "array<variant>" if t == "array" else "map<string,variant>")
        fits = lambda v: F.coalesce(F.schema_of_variant(v).rlike(f"\\A{_JSON_KINDS[item]}\\z"), F.lit(False))
        return F.coalesce(F.forall(whole if t == "array" else F.map_values(whole), fits), F.lit(False))
    if t not in _JSON_KINDS:
        return None
    kind = F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))
    return F.coalesce(kind.rlike(f"\\A{_JSON_KINDS[t]}\\z"), F.lit(False))


def json_to_avro(texts: DataFrame, schema: Schema, key: str = "emp_id", column: str = "json",
                 rejects: str | None = None) -> DataFrame:
    """Check Avro JSON texts against ``schema`` and encode the valid ones as Avro binary.

    A text is rejected when it is not a JSON object of the schema's shape,
    when a required field is missing or null, when a non-null optional
    value is not wrapped in an object naming its branch, or when a primitive
    value has the wrong JSON kind (a number for a string, text for a long). Rejected texts
    give no row; they are written apart as Parquet to ``rejects``, by default a
    fresh folder below the session's work folder.
    """
    read_type = T.StructType(
        list(_json_read_type(schema.root).fields) + [T.StructField("_corrupt", T.StringType())])
    both = F.struct(
        F.from_json(column, read_type, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
        .alias("j"),
        F.try_parse_json(F.col(column)).alias("v"))
    parsed = (texts.select(F.col(key).alias("_key"), column, evaluate_once(both).alias("_p"))
                   .select("_key", column, F.col("_p.j").alias("_j"), F.col("_p.v").alias("_v")))
    valid = F.col("_j").isNotNull() & F.col("_j._corrupt").isNull()
    values = {}
    for f in schema.fields:
        ok, val = _json_checks(f["type"], F.col(f"_j.{f['name']}"), f["name"])
        valid = valid & ok
        # Avro field names are plain identifiers, so they need no quoting in the path.
        kind_ok = _kind_check(f["type"], F.col("_v"), f"$['{f['name']}']")
        if kind_ok is not None:
            valid = valid & F.when(F.col(f"_j.{f['name']}").isNull(), F.lit(True)).otherwise(kind_ok)
        values[f["name"]] = val
    checked = parsed.select("_key", column, F.coalesce(valid, F.lit(False)).alias("_valid"),
                            *[v.alias(n) for n, v in values.items()])
    encoded = checked.select(F.col("_key").alias(key), "_valid",
                             F.when(~F.col("_valid"), F.col(column)).alias(column),
                             F.when(F.col("_valid"), encode_record(schema)).alias("payload"))
    spark = texts.sparkSession
    encoded = files.save(encoded, new_work_path(spark, "avro-checked"))
    files.write_parquet(encoded.where(~F.col("_valid")).select(key, column),
                        output_path(spark, rejects, "avro-json-rejects"))
    return encoded.where("_valid").select(key, "payload")


def write_employee_avro(spark: SparkSession, base_dir: str, path: str) -> Schema:
    """Write the six Employee fields of every record as Avro container files at ``path``."""
    schema = employee_schema(spark, base_dir, EMPLOYEE_SCHEMA_ID)
    text = avro_schema_text(spark, base_dir, EMPLOYEE_SCHEMA_ID)
    encoded = _records(spark, base_dir).select(encode_record(schema).alias("record"))
    write_avro_files(encoded, path, text)
    return schema


def avro_schema_text(spark: SparkSession, base_dir: str, schema_id: int) -> str:
    from weft.functions.avro_schema import registry_schema_json
    return registry_schema_json(table(spark, base_dir, "schema_versions"), schema_id)


def avro_file_export(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write employee records as uncompressed Avro container files, then read them back.

    Files embed the Employee schema and are one per write task. Without
    ``output`` a fresh folder below the session's checkpoint folder is used.
    """
    path = output or new_work_path(spark, "avro-export")
    write_employee_avro(spark, base_dir, path)
    return read_avro_files(spark, path)


def avro_file_ingest(spark: SparkSession, path: str, reader_schema_json: str) -> DataFrame:
    """Load Avro container files under a (newer) reader schema."""
    return read_avro_files(spark, path, reader_schema_json)


def load_avro_archive(spark: SparkSession, path: str) -> DataFrame:
    """One table from a folder of container files, whatever their codecs.

    Decimals, dates and timestamps keep their types and don't depend on the
    session's time zone.
    """
    return read_avro_files(spark, path)


def grade_schema_text(spark: SparkSession, base_dir: str) -> str:
    """The newer Employee schema (with the optional ``grade`` field)."""
    return avro_schema_text(spark, base_dir, EMPLOYEE_WITH_GRADE_SCHEMA_ID)
