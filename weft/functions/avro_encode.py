"""Avro binary encoding as native Spark expressions.

The encoder walks an Avro schema once, on the driver, and emits a single
Column expression per record: each value becomes lower-level hex text
(zig-zag variable-length integers, length-prefixed UTF-8, blocks for maps
and arrays, union indexes), the pieces are concatenated and ``unhex`` turns
the text into bytes. Rows never leave the JVM, so encoding runs inside
Spark's generated code at scan speed.

Avro JSON (tagged unions, explicit nulls) is produced the same way with
``to_json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weft.functions.avro_schema import Schema, SchemaError, logical_type, nullable_branch, type_name


def _lit_hex_varint(n: int) -> str:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = []
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            break
    return "".join(f"{b:02x}" for b in out)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _varint_sql(z: str, max_bytes: int) -> str:
    """SQL text: hex of the variable-length encoding of the non-negative-as-unsigned long ``z``.

    Byte ``i`` holds bits ``7i..7i+6`` with the high bit set when more bytes
    follow; bytes after the last non-zero group are left out (``concat_ws``
    skips nulls).
    """
    pieces = []
    for i in range(max_bytes):
        group = f"shiftrightunsigned({z}, {7 * i})"
        low = f"({group} & 127)"
        if 7 * (i + 1) < 64 and i + 1 < max_bytes:
            byte = f"if(shiftrightunsigned({z}, {7 * (i + 1)}) != 0, {low} | 128, {low})"
        else:
            byte = low
        piece = f"lpad(hex({byte}), 2, '0')"
        pieces.append(piece if i == 0 else f"if({group} != 0, {piece}, NULL)")
    return f"concat_ws('', {', '.join(pieces)})"


def zigzag_sql(x: str) -> str:
    """SQL text of the zig-zag mapping of a signed long: 0, -1, 1, -2 -> 0, 1, 2, 3."""
    return f"(shiftleft(CAST({x} AS BIGINT), 1) ^ shiftright(CAST({x} AS BIGINT), 63))"


def varint_hex_sql(x: str, kind: str = "long") -> str:
    """SQL text: hex of an Avro ``int``/``long``; ``kind='length'`` for a known non-negative int.

    Values in -64..63 (lengths below 64) take a one-byte fast path, so the
    general expression is only evaluated for larger values.
    """
    if kind == "length":
        z = f"shiftleft(CAST({x} AS BIGINT), 1)"
        return f"if({x} < 64, lpad(hex({z}), 2, '0'), {_varint_sql(z, 5)})"
    z = zigzag_sql(x)
    return (f"if(CAST({x} AS BIGINT) BETWEEN -64 AND 63, lpad(hex({z}), 2, '0'), "
            f"{_varint_sql(z, 5 if kind == 'int' else 10)})")


def _little_endian_sql(bits: str, width: int) -> str:
    return "concat(" + ", ".join(
        f"lpad(hex(shiftright({bits}, {8 * k}) & 255), 2, '0')" for k in range(width)) + ")"


def _bytes_hex_sql(b: str) -> str:
    return f"concat({varint_hex_sql(f'octet_length({b})', 'length')}, hex({b}))"


def _decimal_bytes_sql(c: str, node: dict) -> str:
    """SQL text: the unscaled value of a decimal as 12 big-endian bytes, in two's complement."""
    if node["precision"] > 28 or type_name(node) != "bytes":
        raise SchemaError("only decimals of up to 28 digits stored as bytes can be written")
    unscaled = f"CAST({c} * 1{'0' * node.get('scale', 0)} AS DECIMAL(28, 0))"
    low = f"pmod({unscaled}, 4294967296)"
    high = f"(({unscaled} - {low}) div 4294967296)"
    return f"unhex(concat(lpad(hex({high}), 16, '0'), lpad(hex(CAST({low} AS BIGINT)), 8, '0')))"


def _stored_sql(node, c: str) -> str:
    """SQL text: the value of a logical type as its stored type."""
    logical = logical_type(node)
    if logical is None:
        return c
    if logical == "decimal":
        return _decimal_bytes_sql(c, node)
    if logical == "date":
        return f"unix_date({c})"
    if logical.startswith("local"):
        c = f"CAST(concat(CAST({c} AS STRING), 'Z') AS TIMESTAMP)"
    return f"unix_millis({c})" if logical.endswith("millis") else f"unix_micros({c})"


def _required_sql(c: str, enc: str, what: str) -> str:
    return f"if({c} IS NULL, raise_error({_sql_str('null value for non-null Avro ' + what)}), {enc})"


def value_hex_sql(node, c: str, what: str = "value", depth: int = 0) -> str:
    """SQL text: hex of the Avro binary encoding of SQL expression ``c`` under type ``node``."""
    nb = nullable_branch(node)
    if nb is not None:
        inner, null_index = nb
        if null_index is None:
            return value_hex_sql(inner, c, what, depth)
        value_index = 1 - null_index
        return (f"if({c} IS NULL, '{_lit_hex_varint(null_index)}', "
                f"concat('{_lit_hex_varint(value_index)}', {value_hex_sql(inner, c, what, depth)}))")
    t = type_name(node)
    c = _stored_sql(node, c)
    if t == "null":
        return "''"
    if t == "boolean":
        enc = f"if({c}, '01', '00')"
    elif t == "int":
        enc = (f"if(CAST({c} AS BIGINT) BETWEEN -2147483648 AND 2147483647, {varint_hex_sql(c, t)}, "
               f"raise_error({_sql_str('value out of Avro int range in ' + what)}))")
    elif t == "long":
        enc = varint_hex_sql(c, t)
    elif t == "float":
        bits = f"CAST(java_method('java.lang.Float', 'floatToRawIntBits', CAST({c} AS FLOAT)) AS BIGINT)"
        enc = _little_endian_sql(bits, 4)
    elif t == "double":
        bits = (f"CAST(java_method('java.lang.Double', 'doubleToRawLongBits', CAST({c} AS DOUBLE))"
                " AS BIGINT)")
        enc = _little_endian_sql(bits, 8)
    elif t == "string":
        enc = _bytes_hex_sql(f"CAST({c} AS STRING)")
    elif t == "bytes":
        enc = _bytes_hex_sql(f"CAST({c} AS BINARY)")
    elif t == "fixed":
        msg = _sql_str(f"fixed {node['name']} needs {node['size']} bytes")
        enc = f"if(octet_length({c}) = {node['size']}, hex({c}), raise_error({msg}))"
    elif t == "enum":
        symbols = ", ".join(_sql_str(x) for x in node["symbols"])
        pos = f"array_position(array({symbols}), {c})"
        enc = (f"if({pos} > 0, {varint_hex_sql(f'({pos} - 1)', 'int')}, "
               f"raise_error(concat('unknown enum symbol: ', {c})))")
    elif t in ("array", "map"):
        v = f"e{depth}"
        if t == "array":
            item = value_hex_sql(node["items"], v, "array item", depth + 1)
            items = f"transform({c}, {v} -> {item})"
        else:
            item = (f"concat({_bytes_hex_sql(f'{v}.key')}, "
                    f"{value_hex_sql(node['values'], f'{v}.value', 'map value', depth + 1)})")
            items = f"transform(map_entries({c}), {v} -> {item})"
        enc = (f"if(size({c}) = 0, '00', concat({varint_hex_sql(f'size({c})', 'length')}, "
               f"array_join({items}, ''), '00'))")
    elif t == "record":
        parts = [value_hex_sql(f["type"], f"{c}.{_q(f['name'])}", f"field {f['name']}", depth)
                 for f in node["fields"]]
        enc = f"concat({', '.join(parts)})" if parts else "''"
    else:
        raise SchemaError(f"unsupported type {t}")
    return _required_sql(c, enc, what)


def record_hex_sql(schema: Schema, columns: dict[str, str] | None = None) -> str:
    """SQL text: hex of a whole record whose fields are SQL expressions (default: same-named columns)."""
    parts = []
    for f in schema.fields:
        c = columns[f["name"]] if columns and f["name"] in columns else _q(f["name"])
        parts.append(value_hex_sql(f["type"], c, f"field {f['name']}"))
    return f"concat({', '.join(parts)})" if parts else "''"


def record_hex(schema: Schema, columns: dict[str, str] | None = None) -> Column:
    """Hex text of a whole record as a Column."""
    return F.expr(record_hex_sql(schema, columns))


def encode_record(schema: Schema, columns: dict[str, str] | None = None) -> Column:
    """Avro binary encoding (no header) of the record held in same-named columns.

    ``columns`` maps field names to SQL expressions when the values live
    elsewhere (for example ``{"emp_id": "_rec.emp_id"}``).
    """
    return F.expr(f"unhex({record_hex_sql(schema, columns)})")


def frame_header_hex(schema_id: int) -> str:
    """Registry framing: a zero byte, then the schema id as a 4-byte big-endian int."""
    return "00" + (schema_id & 0xFFFFFFFF).to_bytes(4, "big").hex()


def encode_framed(schema: Schema, schema_id: int,
                  columns: dict[str, str] | None = None) -> Column:
    """Registry-framed message: header followed by the Avro binary record."""
    header = frame_header_hex(schema_id)
    return F.expr(f"unhex(concat('{header}', {record_hex_sql(schema, columns)}))")


def json_value(node, c: Column) -> Column:
    """Column shaped so that ``to_json`` writes Avro JSON for type ``node``.

    A non-null value of a ``[null, T]`` union is wrapped in a one-member
    object named after its branch; bytes become ISO-8859-1 text.
    """
    nb = nullable_branch(node)
    if nb is not None:
        inner, null_index = nb
        if null_index is None:
            return json_value(inner, c)
        branch = inner if isinstance(inner, str) else inner.get("name", type_name(inner))
        return F.when(c.isNotNull(), F.struct(json_value(inner, c).alias(branch)))
    t = type_name(node)
    if t in ("bytes", "fixed"):
        return F.decode(c, "ISO-8859-1")
    if t == "array":
        return F.transform(c, lambda e: json_value(node["items"], e))
    if t == "map":
        return F.transform_values(c, lambda k, v: json_value(node["values"], v))
    if t == "record":
        return F.struct(*[json_value(f["type"], c.getField(f["name"])).alias(f["name"])
                          for f in node["fields"]])
    return c


def avro_json(schema: Schema, columns: dict[str, Column] | None = None) -> Column:
    """Avro JSON text of the record: schema field order, explicit nulls, tagged unions."""
    fields = []
    for f in schema.fields:
        c = columns[f["name"]] if columns and f["name"] in columns else F.col(f["name"])
        fields.append(json_value(f["type"], c).alias(f["name"]))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
