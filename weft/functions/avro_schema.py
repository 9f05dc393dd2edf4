"""Avro schemas as plan metadata: parsing, Spark types, and reader/writer checks.

A schema is a small JSON document, so everything here runs where the plan is
built (or, for registry tables, inside a Spark task per schema row). Row data
never passes through these functions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")

# Writer type -> reader types that can read it (Avro schema resolution promotions).
PROMOTIONS = {
    "int": {"int", "long", "float", "double"},
    "long": {"long", "float", "double"},
    "float": {"float", "double"},
    "double": {"double"},
    "string": {"string", "bytes"},
    "bytes": {"bytes", "string"},
    "boolean": {"boolean"},
    "null": {"null"},
}


#: Logical types that have a Spark type of their own; others are read as what they are stored as.
LOGICAL = {
    ("int", "date"): T.DateType(),
    ("long", "timestamp-millis"): T.TimestampType(),
    ("long", "timestamp-micros"): T.TimestampType(),
    ("long", "local-timestamp-millis"): T.TimestampNTZType(),
    ("long", "local-timestamp-micros"): T.TimestampNTZType(),
}


class SchemaError(ValueError):
    """The schema uses a construct the jobs do not support."""


@dataclass(frozen=True)
class Schema:
    """A parsed Avro schema with named types resolved to their definitions."""

    root: Any
    names: dict

    @property
    def fields(self) -> list[dict]:
        return self.root["fields"]


def _full_name(node: dict, namespace: str | None) -> str:
    name = node["name"]
    if "." in name:
        return name
    ns = node.get("namespace", namespace)
    return f"{ns}.{name}" if ns else name


def parse(schema_json: str | dict) -> Schema:
    """Parse an Avro schema, resolving references to named types."""
    doc = json.loads(schema_json) if isinstance(schema_json, str) else schema_json
    names: dict[str, Any] = {}

    def walk(node, namespace, stack):
        if isinstance(node, str):
            if node in PRIMITIVES:
                return node
            full = node if "." in node or not namespace else f"{namespace}.{node}"
            target = names.get(full) or names.get(node)
            if target is None:
                raise SchemaError(f"unknown type {node}")
            if full in stack or node in stack:
                raise SchemaError(f"recursive type {node} is not supported")
            return target
        if isinstance(node, list):
            return [walk(b, namespace, stack) for b in node]
        t = node["type"]
        if t in ("record", "error"):
            full = _full_name(node, namespace)
            ns = full.rsplit(".", 1)[0] if "." in full else None
            rec = {"type": "record", "name": full, "fields": []}
            names[full] = rec
            names[node["name"]] = rec
            for f in node["fields"]:
                field = dict(f)
                field["type"] = walk(f["type"], ns, stack | {full})
                rec["fields"].append(field)
            return rec
        if t in ("enum", "fixed"):
            full = _full_name(node, namespace)
            out = dict(node, name=full)
            names[full] = out
            names[node["name"]] = out
            return out
        if t == "array":
            return {"type": "array", "items": walk(node["items"], namespace, stack)}
        if t == "map":
            return {"type": "map", "values": walk(node["values"], namespace, stack)}
        if t in PRIMITIVES:
            return dict(node) if logical_type(node) else t
        return walk(t, namespace, stack)

    root = walk(doc, None, frozenset())
    return Schema(root=root, names=names)


def type_name(node) -> str:
    if isinstance(node, str):
        return node
    if isinstance(node, list):
        return "union"
    return node["type"]


def logical_type(node) -> str | None:
    """The logical type of a node if it is one that changes the Spark type."""
    if not isinstance(node, dict):
        return None
    kind, stored = node.get("logicalType"), node["type"]
    if kind == "decimal" and stored in ("bytes", "fixed"):
        precision, scale = node.get("precision", 0), node.get("scale", 0)
        return kind if 0 < precision <= 38 and 0 <= scale <= precision else None
    return kind if isinstance(stored, str) and (stored, kind) in LOGICAL else None


def nullable_branch(node):
    """For ``[null, T]`` or ``[T, null]`` return ``(T, null_index)``; otherwise ``None``."""
    if isinstance(node, list):
        if len(node) == 2 and "null" in node:
            i = node.index("null")
            return node[1 - i], i
        if len(node) == 1:
            return node[0], None
        raise SchemaError("only unions of null and one other type are supported")
    return None


def spark_type(node) -> T.DataType:
    """Spark type of an Avro type (record -> struct, enum -> string, bytes/fixed -> binary)."""
    nb = nullable_branch(node)
    if nb is not None:
        return spark_type(nb[0])
    t = type_name(node)
    logical = logical_type(node)
    if logical == "decimal":
        return T.DecimalType(node["precision"], node.get("scale", 0))
    if logical:
        return LOGICAL[t, logical]
    simple = {
        "null": T.NullType(), "boolean": T.BooleanType(), "int": T.IntegerType(),
        "long": T.LongType(), "float": T.FloatType(), "double": T.DoubleType(),
        "bytes": T.BinaryType(), "string": T.StringType(), "enum": T.StringType(),
        "fixed": T.BinaryType(),
    }
    if t in simple:
        return simple[t]
    if t == "array":
        return T.ArrayType(spark_type(node["items"]), is_nullable(node["items"]))
    if t == "map":
        return T.MapType(T.StringType(), spark_type(node["values"]), is_nullable(node["values"]))
    if t == "record":
        return T.StructType([T.StructField(f["name"], spark_type(f["type"]), is_nullable(f["type"]))
                             for f in node["fields"]])
    raise SchemaError(f"unsupported type {t}")


def is_nullable(node) -> bool:
    return isinstance(node, list) and "null" in node or node == "null"


def struct_type(schema: Schema) -> T.StructType:
    """Spark struct of a record schema; non-null flags follow the Avro types."""
    st = spark_type(schema.root)
    if not isinstance(st, T.StructType):
        raise SchemaError("top-level schema must be a record")
    return st


def required_fields(schema: Schema) -> list[str]:
    """Names of record fields whose type does not admit null."""
    return [f["name"] for f in schema.fields if not is_nullable(f["type"])]


def can_read(reader, writer) -> tuple[bool, str]:
    """Whether data written with ``writer`` can be read with ``reader``.

    Follows Avro schema resolution: records match fields by name, reader
    fields absent from the writer need a default, numbers widen
    (int -> long -> float -> double), strings and bytes interchange, unions
    need a readable branch for every writer branch, enums need the writer's
    symbols.
    """
    if isinstance(reader, Schema):
        reader = reader.root
    if isinstance(writer, Schema):
        writer = writer.root
    if isinstance(writer, list):
        for branch in writer:
            ok, why = can_read(reader, branch)
            if not ok:
                return False, why
        return True, ""
    if isinstance(reader, list):
        for branch in reader:
            if can_read(branch, writer)[0]:
                return True, ""
        return False, f"no union branch reads {type_name(writer)}"
    rt, wt = type_name(reader), type_name(writer)
    if logical_type(reader) == logical_type(writer) == "decimal" and reader.get("scale", 0) != writer.get("scale", 0):
        return False, "decimal scales differ"
    if wt in PROMOTIONS:
        if rt in PROMOTIONS[wt]:
            return True, ""
        return False, f"{wt} cannot be read as {rt}"
    if rt != wt:
        return False, f"{wt} cannot be read as {rt}"
    if rt == "array":
        return can_read(reader["items"], writer["items"])
    if rt == "map":
        return can_read(reader["values"], writer["values"])
    if rt == "enum":
        missing = set(writer["symbols"]) - set(reader["symbols"])
        if missing and "default" not in reader:
            return False, f"enum symbols {sorted(missing)} unknown to reader"
        return True, ""
    if rt == "fixed":
        if reader.get("size") != writer.get("size"):
            return False, "fixed sizes differ"
        return True, ""
    if rt == "record":
        wfields = {f["name"]: f for f in writer["fields"]}
        for f in reader["fields"]:
            names = [f["name"], *f.get("aliases", [])]
            wf = next((wfields[n] for n in names if n in wfields), None)
            if wf is None:
                if "default" not in f:
                    return False, f"field {f['name']} is missing and has no default"
                continue
            ok, why = can_read(f["type"], wf["type"])
            if not ok:
                return False, f"field {f['name']}: {why}"
        return True, ""
    return False, f"unsupported type {rt}"


def registry_schema_json(schemas: DataFrame, schema_id: int) -> str:
    """The schema text registered under ``schema_id`` in a ``(schema_id, schema_json)`` table.

    Only the one matching row is fetched; the filter is pushed to the scan.
    """
    rows = schemas.where(F.col("schema_id") == schema_id).select("schema_json").limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"schema id {schema_id} is {'missing' if not rows else 'not unique'}")
    return rows[0][0]
