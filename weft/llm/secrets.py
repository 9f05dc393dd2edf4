"""Finding secrets in whole texts.

Three kinds follow fixed formats: ``assign`` (a value given to a name such as
password), ``access`` (access key ids) and ``hex`` (long runs of hex digits).
A fourth, ``random``, needs no format: ordinary strings are made of pieces that
a BPE vocabulary knows, while a random string falls apart into very short
tokens, so few characters per token expose it. Strings that look random by
design but hide nothing (digests of usual lengths, UUIDs, identifiers made of
words and numbers, plain numbers) are left out of that kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weft.llm.tokens import encoding, read_ranks
from weft.llm.words import LOWER_ASCII, blocks, map_arrow, texts_of

KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ASSIGN_NAMES = (b"passw", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{16,}")

#: Characters that random strings consist of; shorter runs of them are not examined.
STRING_BYTES = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"))
MIN_RUN = 16
MIN_RANDOM = 20

DIGEST = re.compile(rb"(?i)(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})")
UUID = re.compile(rb"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")
#: Words and numbers joined by separators or by changes of case, as in file_name_2024 or parseHttpHeader2.
IDENTIFIER = re.compile(rb"[_/=+-]*(?:(?:[A-Z]?[a-z]{3,}|[A-Z]{3,}|[0-9]+)[_/=+-]*)+")


def long_runs(data: np.ndarray, allowed: np.ndarray, at_least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of allowed bytes that are long enough."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = allowed[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    long = ends - starts >= at_least
    return starts[long], ends[long]


def is_random(string: bytes, encoder, max_ratio: float) -> bool:
    """Whether a string holds letters and digits, is no known harmless form, and has few characters per token."""
    if len(string) < MIN_RANDOM or not re.search(rb"[0-9]", string) or not re.search(rb"[A-Za-z]", string):
        return False
    if DIGEST.fullmatch(string) or UUID.fullmatch(string) or IDENTIFIER.fullmatch(string):
        return False
    return len(string) <= max_ratio * len(encoder.encode_ordinary(string.decode()))


def secret_spans(text: bytes, runs: list[tuple[int, int]], encoder, max_ratio: float) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` in bytes, sorted; ``runs`` are the text's long runs of string characters."""
    spans = []
    lowered = text.translate(LOWER_ASCII)
    if any(name in lowered for name in ASSIGN_NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if b"AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    for start, end in runs:
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text, start, end)]
    fixed = sorted(spans)
    for start, end in runs:
        if not any(s < end and start < e for s, _, e in fixed) and is_random(text[start:end], encoder, max_ratio):
            spans.append((start, 3, end))
    return sorted(spans)


def find_secrets(
    docs: DataFrame, max_ratio: float = 2.1, ranks_path: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id`` and ``secrets`` of each row: an array of (kind, start, end) in code points, end exclusive.

    Sorted by start, then kind in the order of ``KINDS``. Null and empty texts
    have none; repeated rows are examined one by one. ``max_ratio`` is the
    largest number of characters per token of a random string.
    """
    source = texts_of(docs, id_column, text_column)
    ranks = read_ranks(ranks_path)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        for batch, texts in blocks(batches, "text"):
            joined = np.frombuffer(b"\n".join(t or b"" for t in texts), np.uint8)
            offsets = np.cumsum([0] + [len(t or b"") + 1 for t in texts])
            starts, ends = long_runs(joined, STRING_BYTES, MIN_RUN)
            bounds = np.searchsorted(starts, offsets)
            found = []
            for k, text in enumerate(texts):
                own = slice(bounds[k], bounds[k + 1])
                runs = list(zip((starts[own] - offsets[k]).tolist(), (ends[own] - offsets[k]).tolist()))
                row, done, points = [], 0, 0
                for start, kind, end in secret_spans(text or b"", runs, encoder, max_ratio):
                    points += len(text[done:start].decode())  # all secrets are ASCII
                    done = start
                    row.append({"kind": KINDS[kind], "start": points, "end": points + end - start})
                found.append(row)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(span))], ["id", "secrets"])

    id_type = source.schema["id"].dataType.simpleString()
    return map_arrow(source, scan, f"id {id_type}, secrets array<struct<kind:string,start:bigint,end:bigint>>")
