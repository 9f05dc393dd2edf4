"""Avro object container files as a Spark data source (``format("avro_container")``).

Spark's built-in Avro connector is an optional module; this source covers
container files without it. Records are encoded by the native Spark
expression encoder before the write, so each write task only frames bytes
into blocks; reading splits files at sync markers so one large file is read
by several tasks.

Write: ``df.select(encode_record(schema).alias("record"))`` then
``.write.format("avro_container").mode("append").option("schema", json).save(path)``.
Files embed the schema and are one per write task. Their blocks are stored
plainly unless the option ``codec`` names one of :data:`CODECS`. Files are
written under a staging folder and moved into place on commit, so retried or
failed tasks leave no partial files behind. Files that are already there are
never removed: appending adds to them, overwriting is refused.

Read: ``spark.read.format("avro_container").option("readerSchema", json)``
``.load(path)`` resolves each file's writer schema against the reader
schema (default: the writer schema of the first file). The files of one
folder may use different codecs.
"""

from __future__ import annotations

import bz2
import lzma
import os
import uuid
import zlib
from dataclasses import dataclass

import pyarrow as pa

from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

MAGIC = b"Obj\x01"
SYNC_SIZE = 16
DEFAULT_SPLIT_BYTES = 64 << 20
BLOCK_RECORDS = 4096
BLOCK_BYTES = 1 << 20


CODECS = ("null", "deflate", "snappy", "bzip2", "xz", "zstandard")


def compress(codec: str, block: bytes) -> bytes:
    """The stored form of a block's records."""
    if codec == "null":
        return block
    if codec == "deflate":
        packer = zlib.compressobj(wbits=-15)
        return packer.compress(block) + packer.flush()
    if codec == "snappy":
        return pa.compress(block, "snappy", asbytes=True) + zlib.crc32(block).to_bytes(4, "big")
    if codec == "bzip2":
        return bz2.compress(block)
    if codec == "xz":
        return lzma.compress(block)
    if codec == "zstandard":
        return pa.compress(block, "zstd", asbytes=True)
    raise ValueError(f"unsupported codec {codec!r}")


def decompress(codec: str, stored: bytes) -> bytes:
    """The records of a stored block; damaged blocks raise an error."""
    if codec == "null":
        return stored
    if codec == "deflate":
        return zlib.decompress(stored, wbits=-15)
    if codec == "snappy":
        # The data starts with its plain size, in groups of seven bits, and ends with a checksum.
        size = shift = at = 0
        while True:
            size |= (stored[at] & 0x7F) << shift
            shift += 7
            at += 1
            if not stored[at - 1] & 0x80:
                break
        block = pa.decompress(stored[:-4], size, "snappy", asbytes=True)
        if zlib.crc32(block) != int.from_bytes(stored[-4:], "big"):
            raise ValueError("checksum mismatch in a snappy block")
        return block
    if codec == "bzip2":
        return bz2.decompress(stored)
    if codec == "xz":
        return lzma.decompress(stored)
    if codec == "zstandard":
        with pa.CompressedInputStream(pa.BufferReader(stored), "zstd") as stream:
            return stream.read()
    raise ValueError(f"unsupported codec {codec!r}")


def _filesystem(path: str):
    from weft.session import filesystem_for
    return filesystem_for(path)


def _zigzag_bytes(n: int) -> bytes:
    z = ((n << 1) ^ (n >> 63)) & ((1 << 64) - 1)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _avro_bytes(raw: bytes) -> bytes:
    return _zigzag_bytes(len(raw)) + raw


def header_bytes(schema_json: str, sync: bytes, codec: str = "null") -> bytes:
    """Container header: magic, metadata map (schema and codec), sync marker."""
    meta = {"avro.schema": schema_json.encode("utf-8"), "avro.codec": codec.encode("utf-8")}
    body = bytearray(MAGIC)
    body += _zigzag_bytes(len(meta))
    for k, v in meta.items():
        body += _avro_bytes(k.encode("utf-8")) + _avro_bytes(v)
    body += _zigzag_bytes(0)
    body += sync
    return bytes(body)


class _Stream:
    """Sequential reads over a random-access file, fetched in chunks."""

    def __init__(self, handle, pos: int, size: int, chunk: int = 1 << 20):
        self.handle, self.pos, self.size, self.chunk = handle, pos, size, chunk
        self.buf, self.buf_start = b"", pos

    def _ensure(self, n: int) -> None:
        have = self.buf_start + len(self.buf) - self.pos
        if have >= n:
            return
        keep = self.buf[self.pos - self.buf_start:]
        want = max(n - len(keep), self.chunk)
        more = self.handle.read_at(min(want, self.size - (self.buf_start + len(self.buf))),
                                   self.buf_start + len(self.buf))
        self.buf, self.buf_start = keep + more, self.pos
        if len(self.buf) < n:
            raise EOFError("unexpected end of file")

    def read(self, n: int) -> bytes:
        self._ensure(n)
        off = self.pos - self.buf_start
        self.pos += n
        return self.buf[off:off + n]

    def read_long(self) -> int:
        n = shift = 0
        while True:
            b = self.read(1)[0]
            n |= (b & 0x7F) << shift
            if not b & 0x80:
                return (n >> 1) ^ -(n & 1)
            shift += 7

    def read_bytes(self) -> bytes:
        return self.read(self.read_long())


def read_header(stream: _Stream) -> tuple[dict, bytes]:
    if stream.read(4) != MAGIC:
        raise ValueError("not an Avro container file")
    meta = {}
    while True:
        count = stream.read_long()
        if count == 0:
            break
        if count < 0:
            count = -count
            stream.read_long()
        for _ in range(count):
            k = stream.read_bytes().decode("utf-8")
            meta[k] = stream.read_bytes()
    return meta, stream.read(SYNC_SIZE)


@dataclass
class FileSplit(InputPartition):
    path: str
    start: int
    end: int
    size: int


class AvroContainerDataSource(DataSource):
    """Python data source for Avro container files."""

    @classmethod
    def name(cls) -> str:
        return "avro_container"

    def _reader_schema_json(self) -> str:
        if "readerSchema" in self.options:
            return self.options["readerSchema"]
        fs_, root = _filesystem(self.options["path"])
        files = _list_files(fs_, root)
        if not files:
            raise FileNotFoundError(f"no Avro files under {self.options['path']}")
        with fs_.open_input_file(files[0][0]) as handle:
            meta, _ = read_header(_Stream(handle, 0, files[0][1]))
        return meta["avro.schema"].decode("utf-8")

    def schema(self):
        from weft.functions import avro_schema
        return avro_schema.struct_type(avro_schema.parse(self._reader_schema_json()))

    def reader(self, schema):
        return AvroContainerReader(self.options, self._reader_schema_json())

    def writer(self, schema, overwrite: bool):
        return AvroContainerWriter(self.options, overwrite)


def _list_files(fs_, root: str) -> list[tuple[str, int]]:
    from pyarrow import fs
    info = fs_.get_file_info(root)
    if info.type == fs.FileType.File:
        return [(root, info.size)]
    selector = fs.FileSelector(root, recursive=True, allow_not_found=True)
    out = []
    for f in fs_.get_file_info(selector):
        name = os.path.basename(f.path)
        if f.type == fs.FileType.File and name.endswith(".avro") and not name.startswith(("_", ".")) \
                and "/_" not in f.path[len(root):]:
            out.append((f.path, f.size))
    return sorted(out)


class AvroContainerReader(DataSourceReader):
    def __init__(self, options, reader_json: str):
        self.path = options["path"]
        self.reader_json = reader_json
        self.split_bytes = int(options.get("splitBytes", DEFAULT_SPLIT_BYTES))

    def partitions(self):
        fs_, root = _filesystem(self.path)
        splits = []
        for path, size in _list_files(fs_, root):
            start = 0
            while start < max(size, 1):
                end = min(size, start + self.split_bytes)
                splits.append(FileSplit(path, start, end, size))
                start = end
                if size == 0:
                    break
        return splits

    def read(self, partition: FileSplit):
        from weft.functions import avro_schema
        from weft.functions.avro_decode import _compile, _resolver

        fs_, _ = _filesystem(self.path)
        reader = avro_schema.parse(self.reader_json)
        with fs_.open_input_file(partition.path) as handle:
            head = _Stream(handle, 0, partition.size)
            meta, sync = read_header(head)
            codec = meta.get("avro.codec", b"").decode("utf-8") or "null"
            writer = avro_schema.parse(meta["avro.schema"].decode("utf-8"))
            ok, why = avro_schema.can_read(reader, writer)
            if not ok:
                raise ValueError(f"reader schema cannot read {partition.path}: {why}")
            read_rec, resolve = _compile(writer.root), _resolver(reader.root, writer.root)
            arrow_struct = _arrow_struct_of(reader)
            pos = head.pos if partition.start == 0 else self._next_sync(handle, partition, sync)
            if pos is None:
                return
            stream = _Stream(handle, pos, partition.size)
            while stream.pos < partition.end and stream.pos < partition.size:
                count = stream.read_long()
                block = stream.read(stream.read_long())
                if stream.read(SYNC_SIZE) != sync:
                    raise ValueError(f"sync marker mismatch in {partition.path}")
                block = decompress(codec, block)
                at = 0
                columns: dict[str, list] = {f.name: [] for f in arrow_struct}
                for _ in range(count):
                    rec, at = read_rec(block, at)
                    rec = resolve(rec)
                    for name, values in columns.items():
                        values.append(rec[name])
                if at != len(block):
                    raise ValueError(f"block size mismatch in {partition.path}")
                if count:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[f.name], type=f.type) for f in arrow_struct],
                        schema=pa.schema(list(arrow_struct)))

    @staticmethod
    def _next_sync(handle, split: FileSplit, sync: bytes):
        """Offset just after the first sync marker that ends at or after ``split.start``."""
        pos = max(0, split.start - SYNC_SIZE)
        window = 1 << 20
        while pos < split.size:
            data = handle.read_at(min(window + SYNC_SIZE, split.size - pos), pos)
            i = data.find(sync)
            if i >= 0:
                after = pos + i + SYNC_SIZE
                return after if after - SYNC_SIZE < split.end else None
            if pos + len(data) >= split.size or pos >= split.end:
                return None
            pos += window
        return None


def _arrow_struct_of(schema):
    """Arrow struct type of a record schema, as Spark reads it."""
    from pyspark.sql.pandas.types import to_arrow_type

    from weft.functions import avro_schema
    return to_arrow_type(avro_schema.struct_type(schema))


class AvroContainerWriter(DataSourceArrowWriter):
    def __init__(self, options, overwrite: bool):
        self.path = options["path"]
        self.schema_json = options["schema"]
        self.column = options.get("column", "record")
        self.codec = options.get("codec", "null")
        if self.codec not in CODECS:
            raise ValueError(f"unsupported codec {self.codec!r}")
        self.job = uuid.uuid4().hex
        fs_, root = _filesystem(self.path)
        if overwrite and _list_files(fs_, root):
            raise FileExistsError(f"{self.path} already holds Avro files, which are never overwritten")
        self.staging = f"{root}/_staging-{self.job}"

    def write(self, iterator):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        fs_, _ = _filesystem(self.path)
        fs_.create_dir(self.staging, recursive=True)
        sync = uuid.uuid4().bytes
        name = f"part-{part:05d}-{self.job}-{uuid.uuid4().hex[:8]}.avro"
        target = f"{self.staging}/{name}"
        rows = 0
        with fs_.open_output_stream(target) as out:
            out.write(header_bytes(self.schema_json, sync, self.codec))
            block, size = [], 0
            for batch in iterator:
                for rec in batch.column(self.column).to_pylist():
                    if rec is None:
                        raise ValueError("a record to write is null")
                    block.append(rec)
                    size += len(rec)
                    if len(block) >= BLOCK_RECORDS or size >= BLOCK_BYTES:
                        out.write(_block(block, sync, self.codec))
                        rows += len(block)
                        block, size = [], 0
            if block:
                out.write(_block(block, sync, self.codec))
                rows += len(block)
        return AvroCommitMessage(file=target, name=name, rows=rows)

    def commit(self, messages):
        fs_, root = _filesystem(self.path)
        for m in messages:
            if m is not None:
                fs_.move(m.file, f"{root}/{m.name}")
        if _exists(fs_, self.staging):
            fs_.delete_dir(self.staging)

    def abort(self, messages):
        fs_, _ = _filesystem(self.path)
        if _exists(fs_, self.staging):
            fs_.delete_dir(self.staging)


def _block(records: list[bytes], sync: bytes, codec: str) -> bytes:
    """One data block: record count, stored size, the records as stored, the sync marker."""
    return _zigzag_bytes(len(records)) + _avro_bytes(compress(codec, b"".join(records))) + sync


def _exists(fs_, path: str) -> bool:
    from pyarrow import fs
    return fs_.get_file_info(path).type != fs.FileType.NotFound


@dataclass
class AvroCommitMessage(WriterCommitMessage):
    file: str
    name: str
    rows: int


def register(spark) -> None:
    """Register the ``avro_container`` format with the session (and ship the package)."""
    from weft.session import ship_package

    ship_package(spark)
    spark.dataSource.register(AvroContainerDataSource)


def write_avro_files(df, path: str, schema_json: str, append: bool = False, codec: str = "null") -> None:
    """Write a DataFrame of pre-encoded ``record`` bytes as container files.

    A folder that already holds Avro files is refused unless ``append`` is set,
    which adds files to it.
    """
    register(df.sparkSession)
    (df.write.format("avro_container").mode("append" if append else "overwrite")
       .option("schema", schema_json).option("column", "record").option("codec", codec).save(path))


def read_avro_files(spark, path: str, reader_schema_json: str | None = None):
    """Read container files, optionally under a reader schema."""
    register(spark)
    reader = spark.read.format("avro_container")
    if reader_schema_json:
        reader = reader.option("readerSchema", reader_schema_json)
    return reader.load(path)
