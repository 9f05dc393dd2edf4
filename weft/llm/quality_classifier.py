"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded as a vector that
describes how its characters follow each other (letters, capitals, digits,
marks, symbols, spaces) and how often words echo, which needs no dictionary and
suits any language.
Only documents carry labels: a gated attention layer learns how much each
passage counts, and the score comes from the weighted passage vectors. One
spoilt passage in a long text can thus decide, wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.words import blocks, find_words, map_arrow, texts_of

PASSAGE_BYTES = 512
#: A longer text is encoded in parts of this size, which bounds the memory; a word that lies across two parts counts in each.
PART_BYTES = 2048 * PASSAGE_BYTES
_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\t\r\x0b\x0c", b"\n", b".", b",", b"!?", b"'\"", b";:", b"#*$%&", b"|<>", b"()[]{}/\\@+=_-^~`"]
BYTE_CLASS = np.full(256, 14, np.int64)
for _number, _bytes in enumerate(_CLASSES):
    BYTE_CLASS[list(_bytes)] = _number
BYTE_CLASS[128:] = 15
PAIRS = 256
WIDTH = PAIRS + 1


def encode_passages(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """A vector for every passage of every text, and how many passages each text has (at least one).

    A passage is ``PASSAGE_BYTES`` long, the last one shorter. Its vector holds
    the square roots of the shares of its character-class pairs, and of the
    share of its words that equal the word before them.
    """
    parts = [t[k : k + PART_BYTES] for t in ((t or b"") for t in texts) for k in range(0, max(1, len(t)), PART_BYTES)]
    owner = np.repeat(np.arange(len(texts)), [max(1, -(-len(t or b"") // PART_BYTES)) for t in texts])
    vectors, passages, first, held = [], [], 0, 0
    for k, part in enumerate(parts):
        held += len(part)
        if held >= PART_BYTES or k == len(parts) - 1:
            encoded = _encode_parts(parts[first : k + 1])
            vectors.append(encoded[0])
            passages.append(encoded[1])
            first, held = k + 1, 0
    return np.concatenate(vectors), np.bincount(owner, np.concatenate(passages), len(texts)).astype(np.int64)


def _encode_parts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The passage vectors of texts that fit in memory together, and the number of passages of each."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    passages = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    data = BYTE_CLASS[np.frombuffer(b"".join(texts), np.uint8)]
    starts = np.cumsum(sizes) - sizes
    position = np.arange(len(data)) - np.repeat(starts, sizes)
    passage = np.repeat(np.cumsum(passages) - passages, sizes) + position // PASSAGE_BYTES
    inner = position[1:] % PASSAGE_BYTES > 0
    pairs = passage[1:][inner] * PAIRS + (data[:-1] * 16 + data[1:])[inner]
    total = int(passages.sum())
    counts = np.bincount(pairs, minlength=total * PAIRS).reshape(-1, PAIRS).astype(np.float32)
    words = find_words(texts)
    home = (np.cumsum(passages) - passages)[words.text] + (words.starts - words.text_starts[words.text]) // PASSAGE_BYTES
    echoes = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])) + 1
    echoed = np.bincount(home[echoes], minlength=total) / np.maximum(1, np.bincount(home, minlength=total))
    shares = np.column_stack([counts / np.maximum(1, counts.sum(1, keepdims=True)), echoed.astype(np.float32)])
    return np.sqrt(shares), passages


class Model(NamedTuple):
    """Gated attention ``w·(tanh(Vh) * sigmoid(Uh))`` over passage vectors ``h = relu(Ex + e)``, and a linear output."""

    E: np.ndarray
    e: np.ndarray
    V: np.ndarray
    U: np.ndarray
    w: np.ndarray
    c: np.ndarray
    b: np.ndarray


def _forward(m: Model, x: np.ndarray, sizes: np.ndarray):
    starts = np.cumsum(sizes) - sizes
    h = np.maximum(0, x @ m.E + m.e)
    t, g = np.tanh(h @ m.V), 1 / (1 + np.exp(-(h @ m.U)))
    weight = (t * g) @ m.w
    weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, starts), sizes))
    weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
    pooled = np.add.reduceat(weight[:, None] * h, starts)
    return h, t, g, weight, pooled, 1 / (1 + np.exp(-np.clip(pooled @ m.c + m.b, -30, 30)))


def score_bags(model: Model, x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each bag of passages."""
    return _forward(model, x, sizes)[-1]


def train(x: np.ndarray, sizes: np.ndarray, labels: np.ndarray, epochs: int = 40, batch: int = 256, hidden: int = 24, gate: int = 12, seed: int = 11) -> Model:
    """Fit the model by Adam on mini-batches of bags; the loss is the documents' cross-entropy."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    m = Model(normal(x.shape[1], hidden) * 4, np.zeros(hidden, np.float32), normal(hidden, gate), normal(hidden, gate), normal(gate), normal(hidden), np.zeros(1, np.float32))
    first, second = [np.zeros_like(p) for p in m], [np.zeros_like(p) for p in m]
    starts, step = np.cumsum(sizes) - sizes, 0
    for _ in range(epochs):
        for bags in np.array_split(rng.permutation(len(sizes)), max(1, len(sizes) // batch)):
            own = sizes[bags]
            rows = np.repeat(starts[bags] - (np.cumsum(own) - own), own) + np.arange(own.sum())
            xb = x[rows]
            h, t, g, a, pooled, p = _forward(m, xb, own)
            d = (p - labels[bags]) / len(bags)
            dpooled = np.repeat(d[:, None] * m.c, own, 0)
            da = (dpooled * h).sum(1)
            ds = a * (da - np.repeat(np.add.reduceat(a * da, np.cumsum(own) - own), own))
            dt, dg = ds[:, None] * m.w * g * (1 - t**2), ds[:, None] * m.w * t * g * (1 - g)
            dh = (a[:, None] * dpooled + dt @ m.V.T + dg @ m.U.T) * (h > 0)
            gradients = (xb.T @ dh, dh.sum(0), h.T @ dt, h.T @ dg, (t * g).T @ ds, pooled.T @ d, d.sum(keepdims=True))
            step += 1
            for parameter, one, two, grad in zip(m, first, second, gradients):
                one += 0.1 * (grad - one)
                two += 0.001 * (grad**2 - two)
                parameter -= 0.01 * (one / (1 - 0.9**step)) / (np.sqrt(two / (1 - 0.999**step)) + 1e-8)
    return m


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = 3_000, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality"
) -> Model | None:
    """Learn from labelled documents; None where there are fewer than two kinds of label.

    At most ``max_rows`` documents, chosen by a hash of the id, take part, each
    with all its passages. The bound concerns the fitting only.
    """
    known = labels.select(labels[id_column].alias("id"), labels[label_column].cast("int").alias("label")).where("label is not null")
    chosen = known.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_rows)
    source = texts_of(docs, id_column, text_column).join(F.broadcast(chosen), "id").select("text", "label")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            x, sizes = encode_passages(texts)
            starts = np.cumsum(sizes) - sizes
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[s : s + n].astype("<f2").tobytes() for s, n in zip(starts, sizes)], pa.binary()), batch.column("label")], ["passages", "label"]
            )

    rows = map_arrow(source, encode, "passages binary, label int").orderBy(F.xxhash64("passages")).toPandas()
    if rows["label"].nunique() < 2:
        return None
    bags = [np.frombuffer(p, "<f2").astype(np.float32).reshape(-1, WIDTH) for p in rows["passages"]]
    return train(np.concatenate(bags), np.fromiter(map(len, bags), np.int64), rows["label"].to_numpy(np.float32))


def _scores(model: Model | None, texts: list[bytes | None]) -> np.ndarray:
    return score_bags(model, *encode_passages(texts)).astype(float) if model else np.full(len(texts), 0.5)


def score_documents(docs: DataFrame, model: Model | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher: better) of each row, from all passages of its whole text.

    A null or empty text is one empty passage. Without a model every score is 0.5.
    """
    source = texts_of(docs, id_column, text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(_scores(model, texts), pa.float64())], ["id", "score"])

    return map_arrow(source, score, f"id {source.schema['id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: Model | None, threshold: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows whose text scores ``threshold`` or more, with all their columns."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches, text_column):
            encoded = [t.encode() if isinstance(t, str) else t for t in texts]
            yield part.filter(pa.array(_scores(model, encoded) >= threshold))

    return map_arrow(docs, choose, docs.schema)
