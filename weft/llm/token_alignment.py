"""Alignment of the tokens of two tokenizers, and how often their tokens meet in a corpus.

Both tokenizers cut the same bytes. The tokens of both are sorted by their start
and their ends accumulated to a running maximum; wherever a start reaches it, a
group ends. Within a group every token is linked to those of the other side that it
overlaps.

Neither tokenizer joins anything across a single space between two words. Each
distinct word of about a megabyte of text is therefore aligned once, and a
document's alignment is put together from those of its words. How many documents
hold a pair of linked tokens is counted for the distinct pairs of such a chunk
first, so the shuffles carry a row for each distinct pair of a chunk rather than
one for each link. Of a document they carry its distinct pairs, each with the number
of its links, as its sums need neither the words nor their order.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from weft.llm import pieces
from weft.llm.tokens import encoding, read_ranks
from weft.llm.words import add_up, blocks, map_arrow, stored

#: Spaces at which both tokenizers cut whatever stands around them.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Bytes of text in a chunk (one text at least), and characters that are tokenized at once.
CHUNK, AT_ONCE = 1 << 20, 1 << 18


class Tokens(NamedTuple):
    """Tokens in order: ids, and the byte offsets where each starts and ends."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def coalesce(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The group that each token of ``a`` and of ``b`` belongs to, counted from 0."""
    starts, ends = np.concatenate([a.starts, b.starts]), np.concatenate([a.ends, b.ends])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    groups = np.zeros(len(order), np.int64)
    groups[order[1:]] = np.cumsum(starts[order][1:] >= reached[:-1])
    return groups[: len(a.ids)], groups[len(a.ids) :]


def overlaps(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of all tokens that share a byte; each side's tokens don't overlap among themselves."""
    first = np.searchsorted(b.ends, a.starts, "right")
    times = np.searchsorted(b.starts, a.ends, "left") - first
    left = np.repeat(np.arange(len(a.ids)), times)
    return left, np.arange(len(left)) - np.repeat(np.cumsum(times) - times - first, times)


class Tokenizers:
    """A byte-level BPE vocabulary (a) and a SentencePiece model (b), with the bytes of all their tokens."""

    def __init__(self, ranks: bytes, model: bytes):
        self.first, self.second = encoding(ranks), pieces.encoder(model).library
        self.bytes_a = [self.first.decode_single_token_bytes(k) for k in range(self.first.n_vocab)]
        names = [self.second.id_to_piece(k) for k in range(self.second.get_piece_size())]
        self.bytes_b = [bytes([int(n[3:5], 16)]) if self.second.is_byte(k) else n.replace(pieces.MARK, " ").encode() for k, n in enumerate(names)]
        self.sizes = [np.array([len(x) for x in side]) for side in (self.bytes_a, self.bytes_b)]
        self.names = np.array([str(k) for k in range(max(len(self.bytes_a), len(self.bytes_b)))], object)

    def encode(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of both sides for stretches of words, each preceded by a space; None for a word whose bytes are not kept."""
        text = " ".join(words)
        a, b = self.first.encode_ordinary(" " + text), self.second.encode_as_numpy(text)
        written = b" " + text.encode()
        if b"".join(map(self.bytes_a.__getitem__, a)) == written and b"".join(map(self.bytes_b.__getitem__, b.tolist())) == written:
            return [(np.array(a, np.int64), b.astype(np.int64))]
        if len(words) == 1:
            return [None]
        middle = len(words) // 2
        return self.encode(words[:middle]) + self.encode(words[middle:])


@lru_cache(maxsize=1)
def tokenizers(ranks: bytes, model: bytes) -> Tokenizers:
    return Tokenizers(ranks, model)


class AlignedWords(NamedTuple):
    """Alignments of distinct words; ``totals`` has a row for each: tokens of a and b, groups, and links."""

    kept: np.ndarray
    totals: np.ndarray
    groups: list[str]
    links: np.ndarray


def align_words(words: list[str], both: Tokenizers) -> AlignedWords:
    """Align each word with the space before it. ``links`` holds the pairs of ids, word by word, as ``a * size of b + b``."""
    regular = [not (w[:1].isspace() or w[-1:].isspace()) for w in words]
    order = sorted(range(len(words)), key=lambda k: not regular[k])
    encoded, stretch, held = [], [], 0
    for k in order:
        if stretch and (held > AT_ONCE or not regular[k]):
            encoded, stretch, held = encoded + both.encode(stretch), [], 0
        stretch.append(words[k])
        held += len(words[k]) + 1
    encoded += both.encode(stretch) if stretch else []

    sizes = np.array([len(words[k].encode()) + 1 for k in order], np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    kept = np.ones(len(words), bool)
    sides, origin = ([], []), 0
    for found in encoded:
        if found is None:
            word = int(np.searchsorted(bounds, origin, "right")) - 1
            kept[order[word]] = False
            origin = int(bounds[word + 1])
            continue
        for side, ids, lengths in zip(sides, found, both.sizes):
            ends = origin + np.cumsum(lengths[ids])
            side.append(Tokens(ids, ends - lengths[ids], ends))
        origin = int(sides[0][-1].ends[-1])
    empty = [np.empty(0, np.int64)]
    a, b = (Tokens(*(np.concatenate(empty + [getattr(t, field) for t in side]) for field in Tokens._fields)) for side in sides)

    of_a, of_b = coalesce(a, b)
    word_a, word_b = (np.searchsorted(bounds, t.starts, "right") - 1 for t in (a, b))
    left, right = overlaps(a, b)
    count_a, count_b = np.bincount(of_a), np.bincount(of_b)
    tokens = (np.bincount(word_a, minlength=len(words)), np.bincount(word_b, minlength=len(words)))
    last_a, last_b = np.append(of_a[1:] != of_a[:-1], True)[: len(of_a)], np.append(of_b[1:] != of_b[:-1], True)[: len(of_b)]
    totals = np.stack([*tokens, np.bincount(word_b[last_b], minlength=len(words)), np.bincount(word_a[left], minlength=len(words))], axis=1)

    # Ids and the marks after them, those of a before those of b in each group.
    texts = np.empty(2 * (len(of_a) + len(of_b)), object)
    for own, side, last, mark, before in (
        (of_a, a, last_a, "|", np.cumsum(count_b) - count_b),
        (of_b, b, last_b, ";", np.cumsum(count_a)),
    ):
        place = 2 * (np.arange(len(own)) + before[own])
        texts[place] = both.names[side.ids]
        texts[place + 1] = np.array([",", mark], object)[last.astype(int)]
    texts = texts.tolist()
    stops = 2 * np.cumsum(tokens[0] + tokens[1])
    groups = [""] * len(words)
    for k, stop, size in zip(order, stops.tolist(), (2 * (tokens[0] + tokens[1])).tolist()):
        groups[k] = "".join(texts[stop - size : stop - 1]) if size else ""

    # Back from the order of the stretches to that of the words.
    back = np.argsort(np.array(order, np.int64))
    codes = a.ids[left] * len(both.bytes_b) + b.ids[right]
    begins = np.cumsum(totals[:, 3]) - totals[:, 3]
    return AlignedWords(kept, totals[back], groups, codes[_spread(begins[back], totals[back, 3])])


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``starts`` and have ``sizes``, range by range."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over consecutive ranges of values; exact for integers."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])
    ends = np.cumsum(sizes)
    return sums[ends] - sums[ends - sizes]


def _packed(values: np.ndarray) -> bytes:
    """32-bit values with their lowest bytes first, then the next ones: files compress the empty upper bytes away."""
    return np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _chunk(texts: list[str | None], both: Tokenizers) -> dict:
    """Alignment of a chunk's texts, and for each distinct pair of linked ids how many of them hold it."""
    numbers: defaultdict[str, int] = defaultdict(count().__next__)
    own = []
    for text in texts:
        parts, start = [], 0
        while text and start <= len(text):
            cut = BETWEEN_WORDS.search(text, start + AT_ONCE)
            end = cut.start() if cut else len(text)
            words = BETWEEN_WORDS.split(text[start:end])
            parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            start = end + 1
        own.append(np.concatenate(parts) if parts else np.empty(0, np.int64))
    words = list(numbers)
    aligned = align_words(words, both)
    own = [found if aligned.kept[found].all() else found[:0] for found in own]
    sizes, flat = np.array([len(found) for found in own], np.int64), np.concatenate(own)
    totals = _sums(aligned.totals[flat], sizes)

    pairs, places = np.unique(aligned.links, return_inverse=True)
    held, times = np.unique(np.repeat(np.arange(len(texts)), sizes) * len(words) + flat, return_counts=True)
    document, word = np.divmod(held, max(len(words), 1))
    links = aligned.totals[:, 3]
    at = places[_spread((np.cumsum(links) - links)[word], links[word])]
    seen, times = add_up(np.repeat(document, links[word]) * max(len(pairs), 1) + at, np.repeat(times, links[word]))
    document, place = np.divmod(seen, max(len(pairs), 1))
    return {
        "totals": totals,
        "groups": [";".join([aligned.groups[k] for k in found.tolist()]) for found in own],
        "n_pairs": np.bincount(document, minlength=len(texts)),
        "places": _packed(place),
        "times": _packed(times),
        "pairs": pairs,
        "holders": np.bincount(place, minlength=len(pairs)),
    }


def align_texts(
    docs: DataFrame,
    keep_groups: Callable[[Column], Column] = lambda groups: groups,
    ranks_path: str | None = None,
    model_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """How both tokenizers' tokens of every text, with a space before it, relate.

    Returns ``id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs
    of tokens that overlap), ``groups``, ``n_best`` and ``count_sum``. A pair of ids counts as many
    times as texts hold it linked, over all texts. ``n_best`` counts
    the links whose pair has the highest count of all with the same id of a;
    ``count_sum`` adds up the counts of all links. ``groups`` lists the
    ids, such as ``a1,a2|b1;a3|b2,b3``; ``keep_groups`` can reduce this
    text, which is several times as long as the document, before it is stored.

    Null and empty texts, and those whose bytes a tokenizer does not keep, have
    no tokens: zeros and empty ``groups``. Every row counts as a text of its own.
    """
    ranks, model = read_ranks(ranks_path), pieces.read_model(model_path)
    source = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    texts = f"array<struct<id: {id_type}, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, n_pairs: bigint, groups: string>>"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(ranks, model)
        chunk = TaskContext.get().partitionId() << 32
        for batch, found in blocks(batches, "text", CHUNK):
            result = _chunk(found, both)
            columns = [batch.column("id"), *(pa.array(c) for c in result["totals"].T), pa.array(result["n_pairs"]), pa.array(result["groups"], pa.string())]
            rows = pa.StructArray.from_arrays(columns, ["id", "n_a", "n_b", "n_groups", "n_links", "n_pairs", "groups"])
            whole = lambda values: pa.ListArray.from_arrays([0, len(values)], values)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([chunk]),
                    whole(rows),
                    *(pa.array([result[k]], pa.binary()) for k in ("places", "times")),
                    *(whole(pa.array(result[k], pa.int64())) for k in ("pairs", "holders")),
                ],
                ["chunk", "texts", "places", "times", "pairs", "holders"],
            )
            chunk += 1

    chunks = map_arrow(source, align, f"chunk bigint, texts {texts}, places binary, times binary, pairs array<bigint>, holders array<bigint>")
    chunks = stored(chunks.withColumn("texts", F.transform("texts", lambda t: t.withField("groups", keep_groups(t["groups"])))), "aligned-chunks")

    held = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "pair"))
    held = held.select("chunk", "place", "pair.pairs", "pair.holders")
    counts = held.groupBy("pairs").agg(F.sum("holders").alias("count"))
    # As many rows for an id of a as there are ids of b, at most.
    same_a = Window.partitionBy(F.expr(f"pairs div {pieces.encoder(model).library.get_piece_size()}"))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(same_a))
    found = held.select("chunk", "place", "pairs").join(counts, "pairs").groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("place", "count", "best"))).alias("found"))
    answered = chunks.drop("pairs", "holders").join(found.select("chunk", "found.count", "found.best"), "chunk", "left")

    def sum_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                rows = pa.RecordBatch.from_struct_array(batch.column("texts")[k].values)
                places, times = (_unpacked(batch.column(c)[k].as_py()) for c in ("places", "times"))
                values = np.zeros((len(places), 2), np.int64)
                for column, name in enumerate(("best", "count")):
                    if len(places):
                        values[:, column] = batch.column(name)[k].values.to_numpy(zero_copy_only=False)[places] * times
                sums = _sums(values, rows.column("n_pairs").to_numpy())
                shown = rows.select(["id", "n_a", "n_b", "n_groups", "n_links", "groups"])
                yield pa.RecordBatch.from_arrays([*shown.columns, pa.array(sums[:, 0]), pa.array(sums[:, 1])], [*shown.schema.names, "n_best", "count_sum"])

    groups_type = chunks.schema["texts"].dataType.elementType["groups"].dataType.simpleString()
    schema = f"id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups {groups_type}, n_best bigint, count_sum bigint"
    return map_arrow(answered, sum_links, schema)
