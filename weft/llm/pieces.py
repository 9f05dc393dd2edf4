"""SentencePiece encoding that keeps the place of every piece in the original text, and decoding.

A text is normalised from left to right: at each place the longest entry of the
model's compiled character map is replaced, anything else passes unchanged, and
spaces become visible marks. Every normalised byte remembers the source bytes
that it came from, so each piece can be projected back to a byte span of the
text as it was written, whatever the map changed.

No piece of the usual models holds a space mark after another character, so
merges never reach over the start of a word, and long texts are handled in parts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from weft.llm.words import blocks, map_arrow

MARK = "▁"
#: A model's settings after these bytes take normalised text as it is.
TAKE_AS_IS = b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x00"
#: Characters of a part of a long text, and pieces decoded at once.
PART, DECODED = 1 << 20, 1 << 16
WORD_START = re.compile(f"(?<=[^ {MARK}]) (?=[^ {MARK}])")


class Normalised(NamedTuple):
    """A normalised text; ``starts`` and ``ends`` bound the source bytes of each of its UTF-8 bytes."""

    text: str
    starts: np.ndarray
    ends: np.ndarray


class Normaliser:
    """Longest-prefix replacement by a compiled character map, with the model's rules for spaces."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceNormalizer(model_proto=model)
        try:
            self.replacements = dict(library.decompile())
        except RuntimeError:  # the model has no map
            self.replacements = {}
        self.lengths: dict[str, list[int]] = {}
        for key in self.replacements:
            self.lengths.setdefault(key[0], []).append(len(key))
        self.lengths = {first: sorted(set(found), reverse=True) for first, found in self.lengths.items()}
        sample = library.normalize("a  b")
        self.prefix = sample[0] != "a"
        self.collapses = len(sample) == 3 + self.prefix
        self.space = MARK if MARK in sample else " "
        if sample[-1] != "b":
            raise ValueError("models that mark spaces at the end of words are not supported")

    def __call__(self, text: str) -> Normalised:
        if self.replacements or self.collapses:
            return self._mapped(text)
        data = np.frombuffer(text.encode(), np.uint8)
        starts = np.repeat(np.arange(len(data), dtype=np.int32), np.where(data == 32, len(self.space.encode()), 1))
        ends = starts + 1
        if self.prefix and text:
            nothing = np.zeros(len(self.space.encode()), np.int32)
            text, starts, ends = " " + text, np.concatenate([nothing, starts]), np.concatenate([nothing, ends])
        return Normalised(text.replace(" ", self.space), starts, ends)

    def _replaced(self, text: str) -> Iterator[tuple[str, int, int, bool]]:
        """Each normalised character, the bounds of its source bytes, and whether it was in the map."""
        place = at = 0
        while place < len(text):
            length = next((n for n in self.lengths.get(text[place], ()) if text[place : place + n] in self.replacements), 0)
            source = text[place : place + max(length, 1)]
            end = at + len(source.encode())
            for character in self.replacements[source] if length else source:
                yield character, at, end, length > 0
            place, at = place + len(source), end

    def _mapped(self, text: str) -> Normalised:
        kept: list[tuple[str, int, int, bool]] = []
        for found in self._replaced(text):
            if not (self.collapses and found[0] == " " and (not kept or kept[-1][0] == " ")):
                kept.append(found)
        while self.collapses and kept and kept[-1][0] in (" ", self.space):
            kept.pop()
        if self.prefix and kept:
            kept.insert(0, (" ", kept[0][1], kept[0][1], True))
        starts, ends = [], []
        for character, start, end, changed in kept:
            size = len((self.space if character == " " else character).encode())
            whole = changed or character == " "
            starts += [start] * size if whole else range(start, end)
            ends += [end] * size if whole else range(start + 1, end + 1)
        return Normalised("".join(k[0] for k in kept).replace(" ", self.space), np.array(starts, np.int32), np.array(ends, np.int32))


class Encoder:
    """Pieces of texts under one model, with their byte spans."""

    def __init__(self, model: bytes):
        self.normalise = Normaliser(model)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.segments = sentencepiece.SentencePieceProcessor(model_proto=model + TAKE_AS_IS)
        pieces = [self.library.id_to_piece(k) for k in range(self.library.get_piece_size())]
        plain = self.normalise.prefix and not (self.normalise.replacements or self.normalise.collapses)
        self.divisible = plain and not any(MARK in p.lstrip(MARK) for p in pieces)
        self.sizes = np.array([1 if self.library.is_byte(k) else len(p.encode()) for k, p in enumerate(pieces)])
        self.unknown = self.library.unk_id()

    def _segment(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a normalised text's pieces and the number of its UTF-8 bytes that each covers."""
        ids = self.segments.encode_as_numpy(text)
        sizes = self.sizes[ids]
        if self.unknown in ids:
            surfaces = self.segments.encode(text, out_type=str)
            sizes = np.array([len(s.encode()) if k == self.unknown else size for k, s, size in zip(ids, surfaces, sizes)], np.int64)
        return ids, sizes

    def _parts(self, text: str) -> Iterator[str]:
        """Parts of a long text that are encoded alike on their own; each but the first lacks the space before it."""
        start = 0
        if self.divisible:
            while len(text) - start > PART and (found := WORD_START.search(text, start + PART)):
                yield text[start : found.start()]
                start = found.end()
        yield text[start:]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the pieces of a text, and where in its UTF-8 bytes each starts and ends."""
        results, origin = [], 0
        for number, part in enumerate(self._parts(text)):
            normal = self.normalise(part)
            ids, sizes = self._segment(normal.text)
            last = np.cumsum(sizes)
            starts, ends = normal.starts[last - sizes] + origin, normal.ends[last - 1] + origin
            if number:  # the mark before this part is a space of the text
                starts[0] -= 1
            results.append((ids, starts, np.maximum(ends, starts)))
            origin += len(part.encode()) + 1
        return tuple(np.concatenate(column) for column in zip(*results))

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for; long lists are decoded in parts that begin with a space mark."""
        texts, start = [], 0
        while start < len(ids):
            end = start + DECODED
            while end < len(ids) and not self.library.id_to_piece(int(ids[end])).startswith(MARK):
                end += 1
            part = ids[start:end].tolist()
            # A leading space is dropped at the very beginning only, so later parts follow another piece.
            texts.append(self.library.decode(self._before + part)[1:] if start else self.library.decode(part))
            start = end
        return "".join(texts)

    @property
    def _before(self) -> list[int]:
        return [self.library.piece_to_id("a")]


def read_model(path: str | None = None) -> bytes:
    """The model's content, by default of ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names; it travels inside the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def encoder(model: bytes) -> Encoder:
    """The encoder of a model; a worker builds it once."""
    return Encoder(model)


def encode_texts(docs: DataFrame, model_path: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_tokens``, ``ids``, ``starts`` and ``ends`` of every text, begin and end ids included.

    The last three are little-endian unsigned 32-bit integers, one for each
    piece. ``starts`` and ``ends`` are byte offsets in the text; the begin and
    end ids have empty spans at its ends. Null texts count as empty; an empty text has
    only the begin and end ids. Each row is encoded on its own.
    """
    model = read_model(model_path)
    source = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        first, last = own.library.bos_id(), own.library.eos_id()
        for batch, texts in blocks(batches, "text"):
            rows = []
            for text in texts:
                ids, starts, ends = own.encode(text or "")
                size = len((text or "").encode())
                rows.append([np.concatenate([[a], found, [b]]).astype("<u4") for a, found, b in ((first, ids, last), (0, starts, size), (0, ends, size))])
            columns = [pa.array([r[k].tobytes() for r in rows], pa.binary()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([len(r[0]) for r in rows], pa.int64()), *columns], ["id", "n_tokens", "ids", "starts", "ends"])

    return map_arrow(source, encode, f"id {id_type}, n_tokens bigint, ids binary, starts binary, ends binary")


def decode_texts(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """The columns of ``encoded`` and ``decoded``, the text that its ``ids`` stand for; null ids give null."""
    model = read_model(model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch, found in blocks(batches, "ids", 1 << 23):
            texts = [None if ids is None else own.decode(np.frombuffer(ids, "<u4")) for ids in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return map_arrow(encoded, decode, f"{fields}, decoded string")
