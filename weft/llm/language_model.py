"""Scoring texts with n-gram counts held in a log-frequency Bloom filter.

The training texts' words and word pairs are counted exactly. Their counts are
quantised to powers of two and stored in one Bloom filter: an n-gram of level q
is entered once for each level up to q. To read a count, the levels are probed
one after the other until one is missing.

Every n-gram is entered, however rare and however many there are. The filter is
cut into segments by the first bits of an n-gram's hash. There are more segments
with more training tokens, so that a segment stays small, and no process ever
holds the whole filter. The distinct n-grams of a block of texts are sent to
their segments once, with their counts in training texts. These fill the segment;
what it then knows of the n-grams comes back to the block, which is scored with
it. A segment has the exact counts of its words beside it, for the unigram baseline.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.words import add_up, blocks, find_words, map_arrow, mix, stored

END = np.uint64(0x5851F42D4C957F2D)
BITS_PER_ENTRY = 6
#: Beyond 256 segments, their number doubles whenever they would get more training tokens than this on average.
SEGMENT_TOKENS = 1 << 18
BLOCK_BYTES = 1 << 22
#: Weights of the pair estimate to choose from.
MIXTURES = (0.0, 0.1, 0.25, 0.45, 0.7, 0.9)


def pack(values: np.ndarray) -> bytes:
    """An array, compressed after its size in bytes. The first bytes of all values come first, so that leading zeros lie together."""
    data = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unpack(data: pa.Buffer | bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(memoryview(data)[:8], "little")
    plain = np.frombuffer(pa.decompress(memoryview(data)[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(plain.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pack_sorted(grams: np.ndarray) -> bytes:
    return pack(np.diff(grams, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def token_stream(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens (A-Z lower-cased words, then one end for each text) and the number of tokens of each text."""
    words = find_words(texts, lower=True)
    sizes = np.bincount(words.text, minlength=len(texts))
    return np.insert(words.hashes, np.cumsum(sizes), END), sizes + 1


def pair_hashes(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each token (an end before the first of a text), and the hash of both."""
    before = np.concatenate([[END], tokens[:-1]])
    return before, mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def tokenise(source: DataFrame) -> DataFrame:
    """Blocks of texts as numbered words: ``vocabulary`` has the hashes, most frequent first, ``tokens`` their numbers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch, texts in blocks(batches, "text", BLOCK_BYTES):
            stream, sizes = token_stream(texts)
            vocabulary, counts = _runs(np.sort(stream))
            tokens = np.searchsorted(vocabulary, stream)
            order = np.argsort(-counts, kind="stable")
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order), dtype=np.uint32)
            whole = pa.array([0, len(texts)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([number]),
                    pa.ListArray.from_arrays(whole, batch.column("id")),
                    pa.ListArray.from_arrays(whole, batch.column("training")),
                    pa.array([pack(sizes.astype(np.int64))]),
                    pa.array([pack(vocabulary[order])]),
                    pa.array([pack(rank[tokens])]),
                ],
                ["block", "id", "training", "sizes", "vocabulary", "tokens"],
            )
            number += 1

    id_type = source.schema["id"].dataType.simpleString()
    return map_arrow(source, encode, f"block bigint, id array<{id_type}>, training array<boolean>, sizes binary, vocabulary binary, tokens binary")


class Block(NamedTuple):
    """A row of :func:`tokenise`: its numbered words, and which of the tokens are in training texts."""

    vocabulary: np.ndarray
    tokens: np.ndarray
    taught: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def read(rows: pa.RecordBatch | pa.Table, k: int) -> Block:
        parts = (("vocabulary", np.uint64), ("tokens", np.uint32), ("sizes", np.int64))
        vocabulary, tokens, sizes = (unpack(rows.column(c)[k].as_buffer(), kind) for c, kind in parts)
        return Block(vocabulary, tokens, np.repeat(rows.column("training")[k].values.to_numpy(zero_copy_only=False), sizes), sizes)


def count_words(texts: DataFrame) -> DataFrame:
    """Exact counts of the training texts' words: ``gram``, ``count``."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = Block.read(batch, k)
                counts = np.bincount(block.tokens[block.taught], minlength=len(block.vocabulary))
                yield pa.RecordBatch.from_arrays([pa.array(block.vocabulary[counts > 0].view(np.int64)), pa.array(counts[counts > 0], pa.int64())], ["gram", "count"])

    return map_arrow(texts, tally, "gram bigint, count bigint").groupBy("gram").agg(F.sum("count").alias("count"))


def count_taught(grams: np.ndarray, taught: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams in order, and how often each one occurs where ``taught`` holds. Sorting values alone is several times as fast as finding their order."""
    distinct, _ = _runs(np.sort(grams))
    learned, times = _runs(np.sort(grams[taught]))
    counts = np.zeros(len(distinct), np.int64)
    counts[np.searchsorted(distinct, learned)] = times
    return distinct, counts


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of sorted values, and how often each occurs."""
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)])
    return ordered[starts], np.diff(starts, append=len(ordered))


def by_segment(grams: np.ndarray, counts: np.ndarray, bits: int) -> list[pa.Array]:
    """Columns ``segment``, ``grams`` and ``counts`` with a row for each segment that some of the sorted n-grams fall in."""
    segments, starts = np.unique(grams >> np.uint64(64 - bits), return_index=True)
    return [
        pa.array(segments.astype(np.int64)),
        pa.array([pack_sorted(part) for part in np.split(grams, starts[1:])], pa.binary()),
        pa.array([pack(part) for part in np.split(counts, starts[1:])], pa.binary()),
    ]


def deal_grams(texts: DataFrame, bits: int) -> DataFrame:
    """Each block's distinct pairs and words (``word``), dealt to segments, with their counts in its training texts (0 if in others only)."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block, number = Block.read(batch, k), batch.column("block")[k].as_py()
                order = np.argsort(block.vocabulary)
                words = block.vocabulary[order], np.bincount(block.tokens[block.taught], minlength=len(order))[order]
                pairs = count_taught(pair_hashes(block.vocabulary[block.tokens])[1], block.taught)
                for word, (grams, counts) in ((False, pairs), (True, words)):
                    columns = by_segment(grams, counts, bits)
                    size = len(columns[0])
                    yield pa.RecordBatch.from_arrays([*columns, pa.array([number] * size), pa.array([word] * size)], ["segment", "grams", "counts", "block", "word"])

    return map_arrow(texts, deal, "segment bigint, grams binary, counts binary, block bigint, word boolean")


def slots(grams: np.ndarray, level: int | np.ndarray, segment_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The word within a segment, and the three bits of that word which stand for n-grams at a level."""
    key = mix(grams + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64))
    bits = np.uint64(1) << (key & np.uint64(63)) | np.uint64(1) << (key >> np.uint64(6) & np.uint64(63)) | np.uint64(1) << (key >> np.uint64(12) & np.uint64(63))
    return (key >> np.uint64(18)).astype(np.int64) % segment_words, bits


def fill_segment(grams: np.ndarray, counts: np.ndarray, segment_words: int) -> np.ndarray:
    """A segment's 64-bit words, with all of the given n-grams entered at each of their levels."""
    levels = 1 + np.floor(np.log2(counts)).astype(np.int64)
    entered = np.repeat(np.arange(len(grams)), levels)
    level = np.arange(len(entered)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
    word, bits = slots(grams[entered], level, segment_words)
    words = np.zeros(segment_words, np.uint64)
    np.bitwise_or.at(words, word, bits)
    return words


def read_segment(words: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Levels of n-grams: they are probed upwards until one is missing. 0 for an n-gram that is not there."""
    found = np.zeros(len(grams), np.uint8)
    left, level = np.arange(len(grams)), 0
    while len(left) and level < 63:
        level += 1
        word, bits = slots(grams[left], level, len(words))
        left = left[words[word] & bits == bits]
        found[left] = level
    return found


def level_counts(levels: np.ndarray) -> np.ndarray:
    """Estimated counts. Within a level they fall off with their square, which puts the mean at 2 ln 2 of its lower end."""
    return np.where(levels > 0, np.where(levels > 1, 1.386, 1.0) * 2.0 ** (levels.astype(float) - 1), 0.0)


class LogFrequencyFilter(NamedTuple):
    """``segments``: rows of ``segment`` and its 64-bit ``words``; ``bits``: how many first bits of a hash number the segment."""

    segments: DataFrame
    bits: int

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """Estimated counts of a few n-grams, read segment by segment. 0 for an n-gram that is not there."""
        levels, segment = np.zeros(len(grams), np.uint8), grams >> np.uint64(64 - self.bits)
        for row in self.segments.where(F.col("segment").isin(np.unique(segment).tolist())).toLocalIterator():
            own = segment == row["segment"]
            levels[own] = read_segment(np.frombuffer(row["words"], np.uint64), grams[own])
        return level_counts(levels)


def segment_bits(tokens: int) -> int:
    return max(8, (-(-tokens // SEGMENT_TOKENS) - 1).bit_length())


def build_filter(partial_counts: DataFrame, tokens: int) -> LogFrequencyFilter:
    """Sum the counts and enter every n-gram; each segment is built by one task from the n-grams that fall in it.

    ``partial_counts`` has rows of ``gram`` and ``count``, or is what :func:`deal_grams` returns.
    """
    bits = segment_bits(tokens)
    segment_words = max(1, -(-tokens * BITS_PER_ENTRY // (64 << bits)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = by_segment(*add_up(batch.column("gram").to_numpy().view(np.uint64), batch.column("count").to_numpy()), bits)
                yield pa.RecordBatch.from_arrays(columns, ["segment", "grams", "counts"])

    def enter(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
        grams, counts = add_up(*(np.concatenate([read(v.as_buffer()) for v in parts[c]]) for c, read in (("grams", unpack_sorted), ("counts", lambda v: unpack(v, np.int64)))))
        words = fill_segment(grams[counts > 0], counts[counts > 0], segment_words)
        return pa.table({"segment": pa.array([key[0].as_py()], pa.int64()), "words": [words.tobytes()]})

    if "segment" not in partial_counts.columns:
        partial_counts = map_arrow(partial_counts.select("gram", "count"), deal, "segment bigint, grams binary, counts binary")
    return LogFrequencyFilter(partial_counts.groupBy("segment").applyInArrow(enter, "segment bigint, words binary"), bits)


def look_up(dealt: DataFrame, words: DataFrame, counted: LogFrequencyFilter) -> DataFrame:
    """What the segments know of the n-grams that :func:`deal_grams` dealt, in the same order.

    Returns ``block``, ``segment``, ``word``, the filter's ``levels`` and, for words, their exact counts ``exact``.
    """

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        parts = [unpack_sorted(v.as_buffer()) for v in asked["grams"]]
        ends = np.cumsum([len(p) for p in parts])
        levels = np.split(read_segment(np.frombuffer(known["words"][0].as_buffer(), np.uint64), np.concatenate(parts)), ends[:-1])
        hashes, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        if known["exact"][0].is_valid:
            exact = known["exact"][0].values
            hashes, counts = add_up(exact.field("gram").to_numpy().view(np.uint64), exact.field("count").to_numpy())
        found = []
        for word, part in zip(asked["word"].to_pylist(), parts):
            own = np.zeros(len(part) if word else 0, np.int64)
            if word and len(hashes):
                at = np.minimum(np.searchsorted(hashes, part), len(hashes) - 1)
                own = np.where(hashes[at] == part, counts[at], 0)
            found.append(pack(own))
        return pa.table(
            {
                "block": asked["block"],
                "segment": asked["segment"],
                "word": asked["word"],
                "levels": pa.array([pack(p) for p in levels], pa.binary()),
                "exact": pa.array(found, pa.binary()),
            }
        )

    segment = F.shiftrightunsigned("gram", 64 - counted.bits).alias("segment")
    exact = words.groupBy(segment).agg(F.collect_list(F.struct("gram", "count")).alias("exact"))
    return (
        dealt.groupBy("segment")
        .cogroup(counted.segments.join(exact, "segment", "left").groupBy("segment"))
        .applyInArrow(answer, "block bigint, segment bigint, word boolean, levels binary, exact binary")
    )


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of each row's whole text, learned from the rows where ``training`` holds.

    Returns ``id``, ``training``, ``n_tokens`` (words and one end), ``n_known``
    (those found in training), ``train_tokens``, ``base_score`` (exact add-half
    unigram model) and ``score``. The latter mixes the share of the previous
    word's occurrences that this word followed, read from the filter, with the
    word's own share. The mixing weight is the one that makes the training
    texts likeliest when each token is left out of its own counts.

    Null and empty texts are one end. A repeated row counts and is scored again.
    Without training rows both models know nothing and give 0.
    """
    source = docs.select(docs[id_column].alias("id"), F.coalesce(training, F.lit(False)).alias("training"), docs[text_column].cast("binary").alias("text"))
    texts = stored(tokenise(source), "tokenised-texts")
    words = stored(count_words(texts), "word-counts")
    tokens, kinds = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    divisor = tokens + 0.5 * (kinds + 1)
    dealt = deal_grams(texts, segment_bits(tokens))
    answers = look_up(dealt, words, build_filter(dealt, tokens))

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("segment")
        of_words, of_pairs = answers.filter(answers["word"]), answers.filter(pc.invert(answers["word"]))
        joined = lambda table, column, kind: np.concatenate([unpack(v.as_buffer(), kind) for v in table[column]])
        block = Block.read(rows, 0)
        sizes, starts = block.sizes, np.cumsum(block.sizes) - block.sizes
        place = np.empty(len(block.vocabulary), np.int64)
        place[np.argsort(block.vocabulary)] = np.arange(len(place))
        exact = joined(of_words, "exact", np.int64)[place][block.tokens]
        known = exact > 0
        about = np.where(known, exact, level_counts(joined(of_words, "levels", np.uint8))[place][block.tokens])
        context = np.concatenate([[about[-1]], about[:-1]])  # every text ends with the same token
        _, pair = np.unique(pair_hashes(block.vocabulary[block.tokens])[1], return_inverse=True)
        together = np.minimum(np.minimum(level_counts(joined(of_pairs, "levels", np.uint8))[pair], about), context)
        scores, left_out = [], []
        for out, less in ((scores, 0.0), (left_out, block.taught.astype(float))):
            alone = (np.maximum(about - less, 0) + 0.5) / max(divisor, 1)
            follows = np.maximum(together - less, 0) / np.maximum(context - less, 1)
            for weight in MIXTURES:
                own = np.where(context - less > 0, weight, 0.0)
                out.append(np.add.reduceat(np.log10(own * follows + (1 - own) * alone), starts))
        lists = lambda columns: pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * len(MIXTURES), pa.array(np.column_stack(columns).ravel()))
        return pa.table(
            {
                "id": rows["id"][0].values,
                "training": rows["training"][0].values,
                "n_tokens": sizes,
                "n_known": np.add.reduceat(known, starts, dtype=np.int64),
                "base": np.add.reduceat(np.log10(exact + 0.5), starts),
                "scores": lists(scores),
                "left_out": lists(left_out),
            }
        )

    id_type = source.schema["id"].dataType.simpleString()
    rows = stored(
        texts.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(score, f"id {id_type}, training boolean, n_tokens bigint, n_known bigint, base double, scores array<double>, left_out array<double>"),
        "text-scores",
    )
    likelihoods = rows.where("training").agg(*[F.sum(F.col("left_out")[k]) for k in range(len(MIXTURES))]).first()
    best = max(range(len(MIXTURES)), key=lambda k: (likelihoods[k] if likelihoods[k] is not None else 0.0, -k))
    return rows.select(
        "id",
        "training",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(divisor)))).alias("base_score"),
        F.col("scores")[best].alias("score"),
    )
