"""Near-duplicate detection with Order MinHash and banded alignment.

Texts are compared as sequences of words (letters and digits, lower-case). Their
runs of five words are labelled with their occurrence number; each sketch keeps
those with the smallest hash values in the order in which they stand in the
text. Two texts share a sketch with a probability that follows their edit
similarity rather than their common vocabulary. Texts that share one are
candidates; a word alignment limited to the band that the wanted similarity
allows decides.

Within a bucket of equal sketches every text is compared with one leader, not
with all others, so a bucket of thousands of copies costs thousands of
alignments, not millions. Each text has another leader in each of its buckets.

A text may resemble only a few members of a very large group and miss them all in
this way. In buckets that still hold several groups, every text is therefore compared
with every text of the other groups. Lengths and counts of words rule out most of
these pairs, texts that merely share a passage among them; no pair is written before
it is known to be a link. A pair whose groups were joined meanwhile needs no alignment.
Buckets with too much text for one task are cut into blocks, and each two blocks meet
in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.components import connected_components
from weft.llm.licenses import TO_WORDS
from weft.llm.words import blocks, find_words, map_arrow, mix, stored, windows
from weft.operators.joins import broadcast_if_small

NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Classes of words that are counted for each text, and those for a closer look at two texts of one bucket.
WORD_CLASSES, FINE_CLASSES = 128, 4096
#: Bytes of text, each text counted as 8 KB more, from which a bucket is cut into blocks.
BLOCK_BYTES = 1 << 25


def _labelled_runs(texts: list[bytes | None], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of words with their occurrence number, the text of each, and the number of words per text.

    A text with fewer words than ``width`` has one run, all its words.
    """
    words = find_words([(t or b"").translate(TO_WORDS) for t in texts])
    sizes = np.bincount(words.text, minlength=len(texts))
    runs, first = windows(words.hashes, words.text, width)
    owner = words.text[first]
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    if len(short):
        starts = np.cumsum(sizes) - sizes
        whole = [mix(np.array([hash(tuple(words.hashes[starts[k] : starts[k] + sizes[k]].tolist())) & (2**64 - 1)], np.uint64))[0] for k in short]
        runs, owner = np.concatenate([runs, np.array(whole, np.uint64)]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        runs, owner = runs[order], owner[order]
    own = mix(runs + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    again = np.concatenate([[False], own[order][1:] == own[order][:-1]]) if len(own) else np.zeros(0, bool)
    if again.any():
        place = np.arange(len(own))
        occurrence = np.empty(len(own), np.uint64)
        occurrence[order] = place - np.maximum.accumulate(np.where(again, 0, place))
        runs = np.where(occurrence > 0, mix(runs + occurrence), runs)
    return runs, owner, sizes


def order_minhash(texts: list[bytes | None], sketches: int, length: int, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """``sketches`` values for each text and its number of words. A text without words has only zeros.

    Each value stands for the ``length`` runs with the smallest hashes under
    one hash function, in text order.
    """
    runs, owner, sizes = _labelled_runs(texts, width)
    result = np.zeros((len(texts), sketches), np.uint64)
    if not len(runs):
        return result, sizes
    starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    lengths = np.diff(np.append(starts, len(runs)))
    for k in range(sketches):
        values = (runs ^ np.uint64(k * 0x2545F4914F6CDD1D + 1 & 2**64 - 1)) * np.uint64(0xD6E8FEB86659FD93)
        values ^= values >> np.uint64(32)
        values *= np.uint64(0x9E3779B97F4A7C15)
        picked = np.full((len(starts), length), len(runs))
        for n in range(length):
            least = np.minimum.reduceat(values, starts)
            at = np.flatnonzero(values == np.repeat(least, lengths))
            texts_at = np.searchsorted(starts, at, "right") - 1
            once = np.concatenate([[True], texts_at[1:] != texts_at[:-1]])
            at, texts_at = at[once], texts_at[once]
            left = least[texts_at] != NONE
            picked[texts_at[left], n] = at[left]
            values[at] = NONE
        picked.sort(axis=1)
        chosen = np.append(runs, np.uint64(0))[picked]
        value = np.zeros(len(starts), np.uint64)
        for n in range(length):
            value = value * np.uint64(0x9E3779B97F4A7C15) + chosen[:, n]
        result[owner[starts], k] = mix(value) | np.uint64(1)
    return result, sizes


def edit_distance(a: list[bytes], b: list[bytes], limit: int) -> int | None:
    """Edit distance of two word sequences, or None if it exceeds ``limit``.

    Only the diagonals within ``limit`` of the main one are computed. The band's
    cells of one row are the bits of an integer, so a row takes a few operations.
    """
    if len(a) < len(b):
        a, b = b, a
    start, end = 0, 0
    while start < len(b) and a[start] == b[start]:
        start += 1
    while end < len(b) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    distance = len(a) - len(b)
    if distance > limit:
        return None
    places: dict[bytes, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << 2 * limit + 2) - 1
    last = 1 << distance + limit
    rises, falls = full & ~((1 << limit) - 1), 0
    for row, word in enumerate(b):
        equal = places.get(word, 0)
        equal = (equal >> row - limit if row > limit else equal << limit - row) & full
        same = (((equal & rises) + rises) ^ rises | equal | falls) & full
        right_rises = falls | full & ~(same | rises)
        right_falls = same & rises
        if not same & last:
            distance += 1
            if distance > limit:
                return None
        rises = right_falls | full & ~(same >> 1 | right_rises)
        falls = same >> 1 & right_rises
    return distance


def word_profile(texts: list[bytes | None], classes: int = WORD_CLASSES) -> np.ndarray:
    """How many words of each class every text has, up to 255. One edit changes a class by one, and at most two classes."""
    words = find_words([(t or b"").translate(TO_WORDS) for t in texts])
    place = words.text * classes + (words.hashes % np.uint64(classes)).astype(np.int64)
    return np.minimum(np.bincount(place, minlength=len(texts) * classes), 255).astype(np.uint8).reshape(len(texts), classes)


def _can_be_close(one: np.ndarray, two: np.ndarray, words_one: np.ndarray, words_two: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of texts their numbers of words and word profiles (a row for each text) allow to be similar."""
    one, two = one.astype(np.int16), two.astype(np.int16)
    edits = np.maximum(np.maximum(one - two, 0).sum(1), np.maximum(two - one, 0).sum(1))
    edits = np.maximum(edits, np.abs(words_one - words_two))
    return edits <= (1 - similarity) * np.maximum(words_one, words_two) + 1e-9


def _profiles(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, WORD_CLASSES)


def _possible(pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose lengths and profiles do not rule out the wanted similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = _can_be_close(_profiles(batch.column("profile_a")), _profiles(batch.column("profile_b")), batch.column("words_a").to_numpy(), batch.column("words_b").to_numpy(), similarity)
            yield batch.select(["a", "b"]).filter(pa.array(close))

    fitting = F.least("words_a", "words_b") >= similarity * F.greatest("words_a", "words_b")
    return map_arrow(pairs.where(fitting).select("a", "b", "words_a", "words_b", "profile_a", "profile_b"), compare, "a bigint, b bigint")


def _are_similar(one: list[bytes], two: list[bytes], similarity: float) -> bool:
    """Whether the edit distance is at most ``1 - similarity`` of the longer text's words."""
    return edit_distance(one, two, int((1 - similarity) * max(len(one), len(two)) + 1e-9)) is not None


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are similar.

    While the ids of the texts in pairs are few enough for every task, only those
    texts are shuffled.
    """
    pairs = stored(pairs, "pairs")
    ends = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "paired-texts")
    texts = texts.join(broadcast_if_small(ends)[0], "node", "left_semi")
    rows = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a").join(
        texts.select(F.col("node").alias("b"), F.col("text").alias("right")), "b"
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                close.append(_are_similar(*(x.as_py().translate(TO_WORDS).split() for x in (left, right)), similarity))
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    return map_arrow(rows.select("a", "b", "left", "right"), align, "a bigint, b bigint")


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """``bucket``, ``node`` and the bucket's ``leader``, for buckets with several texts.

    The leader has the smallest hash; the bucket is part of that hash, so a text
    meets other leaders in each of its buckets.
    """
    entries = nodes.select("node", F.posexplode("sketch").alias("band", "value")).where("value != 0")
    entries = entries.select("node", F.xxhash64("band", "value").alias("bucket"))
    rank = F.col("node").bitwiseXOR(F.col("bucket"))
    leaders = entries.groupBy("bucket").agg(F.min(rank).alias("least"), F.max(rank).alias("most")).where("least != most")
    return entries.join(leaders, "bucket").select("bucket", "node", F.col("least").bitwiseXOR(F.col("bucket")).alias("leader"))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node``, ``component``) after joining the components that ``links`` connect."""
    for end in ("a", "b"):
        links = links.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}")), end)
    moved = connected_components(links.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
    moved = moved.select(F.col("node").alias("component"), F.col("component").alias("joined"))
    return stored(groups.join(moved, "component", "left").select("node", F.coalesce("joined", "component").alias("component")), "groups")


def _unsettled(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """``bucket``, ``node``, ``component`` and all ``buckets`` of the text, for buckets that hold texts of several groups."""
    placed = shared.groupBy("node").agg(F.collect_set("bucket").alias("buckets")).join(groups, "node")
    placed = placed.select(F.explode("buckets").alias("bucket"), "node", "component", "buckets")
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    return placed.join(mixed, "bucket", "left_semi")


def links_between_groups(
    texts: list[bytes], components: np.ndarray, blocks_of: np.ndarray, buckets: list[set[int]], bucket: int, similarity: float
) -> list[tuple[int, int]]:
    """Links (places in ``texts``) that join all groups of one bucket between which there is any link.

    Texts of one block are compared only if all are of that block. Of the buckets
    that two texts share, the smallest compares them.
    """
    words = [t.translate(TO_WORDS).split() for t in texts]
    sizes = np.array([len(w) for w in words])
    order = np.argsort(sizes, kind="stable")
    ordered, groups, blocks_of = sizes[order], components[order], blocks_of[order]
    several = bool((blocks_of != blocks_of[0]).any())
    coarse, fine = (word_profile([texts[k] for k in order], classes) for classes in (WORD_CLASSES, FINE_CLASSES))
    longest = np.searchsorted(ordered, ordered / similarity + 1e-6, "right")
    links = []
    for k in range(len(order)):
        others = np.arange(k + 1, longest[k])
        others = others[groups[others] != groups[k]]
        if several:
            others = others[blocks_of[others] != blocks_of[k]]
        others = others[_can_be_close(coarse[k : k + 1], coarse[others], ordered[k], ordered[others], similarity)]
        own = buckets[order[k]]
        others = others[np.array([min(own & buckets[order[n]]) == bucket for n in others], bool)]
        for start in range(0, len(others), 1024):
            part = others[start : start + 1024]
            for n in part[_can_be_close(fine[k : k + 1], fine[part], ordered[k], ordered[part], similarity)]:
                if groups[n] != groups[k] and _are_similar(words[order[k]], words[order[n]], similarity):
                    links.append((int(order[k]), int(order[n])))
                    groups[groups == groups[n]] = groups[k]
    return links


def _remaining_links(unsettled: DataFrame, texts: DataFrame, similarity: float, block_bytes: int) -> DataFrame:
    """Links ``a``, ``b`` that join all groups between which two texts of one bucket are similar."""
    rows = stored(unsettled.join(texts.select("node", F.octet_length("text").alias("size")), "node"), "unsettled-buckets")
    cuts = rows.groupBy("bucket").agg(F.ceil(F.sum(F.col("size") + 8192) / block_bytes).cast("int").alias("cuts"))
    rows = rows.join(cuts, "bucket").withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), "cuts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
    rows = rows.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
    rows = rows.select("bucket", "first", "second", "block", "node", "component", "buckets").join(texts, "node")

    def compare(cell: pa.Table) -> pa.Table:
        nodes = cell.column("node").to_pylist()
        links = links_between_groups(
            cell.column("text").to_pylist(),
            cell.column("component").to_numpy().copy(),
            cell.column("block").to_numpy(),
            [set(b) for b in cell.column("buckets").to_pylist()],
            cell.column("bucket")[0].as_py(),
            similarity,
        )
        return pa.table({end: pa.array([nodes[link[k]] for link in links], pa.int64()) for k, end in enumerate("ab")})

    return rows.groupBy("bucket", "first", "second").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, similarity: float = 0.8, sketches: int = 16, length: int = 2, width: int = 5, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``id``, ``class_id`` (smallest id of the class), ``class_size`` (rows) and ``n_words`` of each row.

    Classes join texts that are linked directly or through others; a link is an
    edit similarity over words of at least ``similarity``. Equal texts share a
    class. Null texts count as empty; texts without words are only equal to
    identical texts. Repeated rows are rows of one class.
    """
    source = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    source = source.select("id", F.xxhash64("text").alias("node"), F.col("text").cast("binary").alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            values, sizes = order_minhash(texts, sketches, length, width)
            lists = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * sketches, pa.array(values.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("node"), pa.array(sizes, pa.int64()), lists], ["id", "node", "n_words", "sketch"])

    id_type = source.schema["id"].dataType.simpleString()
    rows = stored(map_arrow(source, sketch, f"id {id_type}, node bigint, n_words bigint, sketch array<bigint>"), "sketches")
    nodes = rows.drop("id").dropDuplicates(["node"])
    shared = stored(_shared_buckets(nodes), "shared-buckets")
    met = shared.select("node").distinct()
    chosen, _ = broadcast_if_small(stored(rows.groupBy("node").agg(F.min("id").alias("first")).join(met, "node", "left_semi"), "candidates"))
    of_chosen = (source["node"] == chosen["node"]) & source["id"].eqNullSafe(chosen["first"])
    texts = stored(source.join(chosen, of_chosen, "left_semi").select("node", "text").dropDuplicates(["node"]), "candidate-texts")

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in blocks(batches, "text"):
            profiles = word_profile(found)
            sizes = np.array([len(t.translate(TO_WORDS).split()) for t in found])
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sizes, pa.int64()), pa.array([p.tobytes() for p in profiles], pa.binary())], ["node", "words", "profile"])

    profiles = stored(map_arrow(texts, profile, "node bigint, words bigint, profile binary"), "word-profiles")

    pairs = shared.where("node != leader")
    pairs = pairs.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(profiles.select(F.col("node").alias(end), F.col("words").alias(f"words_{end}"), F.col("profile").alias(f"profile_{end}")), end)
    links = stored(_verified(_possible(pairs, similarity), texts, similarity), "links")
    groups = met.join(connected_components(links), "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    groups = stored(groups, "groups")
    groups = _merged(groups, stored(_remaining_links(_unsettled(shared, groups), texts, similarity, block_bytes), "links"))

    rows = rows.join(groups, "node", "left").withColumn("class", F.coalesce("component", "node"))
    classes = rows.groupBy("class").agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return rows.select("id", "n_words", "class").join(classes, "class").select("id", "class_id", "class_size", "n_words")


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each class of near-duplicates, the one with the smallest id, with all its columns.

    Of rows that repeat an id within a class all stay; drop exact copies first.
    """
    classes = near_duplicates(docs, similarity, id_column=id_column, text_column=text_column)
    dropped = stored(classes.where("id != class_id").select(F.col("id").alias("dropped")).distinct(), "near-duplicates")
    return docs.join(dropped, docs[id_column] == dropped["dropped"], "left_anti")
