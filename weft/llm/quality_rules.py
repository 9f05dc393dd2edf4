"""Quality rules learned as an ordered decision list and applied as Spark expressions.

Every document gets statistics of its whole text. Sequential covering learns
rules for bad documents from labelled ones: a rule grows by the threshold
condition with the largest information gain until it covers no good document,
is pruned on documents kept apart, and is accepted if it stays precise there.
The documents it covers are set aside and the next rule is learned. The list
becomes one conditional expression that anyone can read and Spark runs natively.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.words import IS_SPACE, blocks, find_words, map_arrow, mix, texts_of, windows

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks", "n_echoes")
_IS = {
    "symbol": np.isin(np.arange(256), list(SYMBOLS)),
    "upper": np.isin(np.arange(256), list(range(65, 91))),
    "digit": np.isin(np.arange(256), list(range(48, 58))),
    "mark": np.isin(np.arange(256), list(b"!?.,;:'\"()[]{}")),
}


def text_counts(texts: list[bytes | None]) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text; all 0 for a null or empty one.

    ``word_chars`` are the code points in words; ``n_dup_lines`` the lines with
    a word that equal an earlier line; ``n_repeat_words`` the words inside runs
    of 8 words that the text holds twice or more, the first ones included;
    ``n_echoes`` the words that equal the word before them.
    """
    words = find_words(texts)
    count = len(texts)
    owner = np.repeat(np.arange(count), np.diff(words.text_starts))[: len(words.data)]
    per_text = lambda mask: np.bincount(owner[mask], minlength=count)
    repeated = np.zeros(len(words.hashes) + 1, np.int64)
    runs, first = windows(words.hashes, words.text, REPEAT_WINDOW)
    if len(runs):
        own = mix(runs + words.text[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(own)
        ranked = own[order]
        same = ranked[1:] == ranked[:-1]
        twice = first[order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]]
        repeated[twice] += 1
        np.subtract.at(repeated, np.minimum(twice + REPEAT_WINDOW, len(words.hashes)), 1)
    echoes = (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])
    covered = words.text[np.cumsum(repeated)[:-1] > 0]
    lines, copies = np.zeros(count, np.int64), np.zeros(count, np.int64)
    for k, text in enumerate(texts):
        full = [line for line in (text or b"").split(b"\n") if line.strip()]
        lines[k], copies[k] = len(full), len(full) - len(set(full))
    return {
        "n_words": np.bincount(words.text, minlength=count),
        "word_chars": per_text(~IS_SPACE[words.data] & ((words.data & 0xC0) != 0x80)),
        "n_symbols": per_text(_IS["symbol"][words.data]),
        "n_dup_lines": copies,
        "n_repeat_words": np.bincount(covered, minlength=count),
        "n_lines": lines,
        "n_upper": per_text(_IS["upper"][words.data]),
        "n_digits": per_text(_IS["digit"][words.data]),
        "n_marks": per_text(_IS["mark"][words.data]),
        "n_echoes": np.bincount(words.text[1:][echoes], minlength=count),
    }


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and the ``COUNTS`` of each row."""
    source = texts_of(docs, id_column, text_column)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            counts = text_counts(texts)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(counts[c], pa.int64()) for c in COUNTS)], ["id", *COUNTS])

    id_type = source.schema["id"].dataType.simpleString()
    return map_arrow(source, measure, f"id {id_type}, " + ", ".join(f"{c} bigint" for c in COUNTS))


def features() -> dict[str, Column]:
    """What conditions may test: shares and means that do not depend on a text's length."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "mean_word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "duplicate_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "words_per_line": share("n_words", "n_lines"),
        "upper_share": share("n_upper", "word_chars"),
        "digit_share": share("n_digits", "word_chars"),
        "marks_per_word": share("n_marks", "n_words"),
        "echoed_words": share("n_echoes", "n_words"),
    }


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return (rows[self.feature] > self.threshold) == self.above


def _covered(rule: list[Condition], rows: dict[str, np.ndarray], among: np.ndarray) -> np.ndarray:
    for condition in rule:
        among = among & condition.holds(rows)
    return among


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, among: np.ndarray, max_conditions: int) -> list[Condition]:
    """Add the condition with the largest gain until the rule covers bad documents only."""
    rule: list[Condition] = []
    while len(rule) < max_conditions:
        p, n = (among & bad).sum(), (among & ~bad).sum()
        if not p or not n:
            break
        best, best_gain = None, 1e-9
        for name, values in rows.items():
            seen = np.unique(values[among & bad])
            for threshold in np.unique(np.quantile(seen, np.linspace(0, 1, 33), method="lower")) if len(seen) else ():
                for above, edge in ((True, np.nextafter(threshold, -np.inf)), (False, threshold)):
                    inside = among & ((values > edge) == above)
                    p1, n1 = (inside & bad).sum(), (inside & ~bad).sum()
                    gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n))) if p1 else 0
                    if gain > best_gain:
                        best, best_gain = Condition(name, above, float(edge)), gain
        if best is None:
            break
        rule.append(best)
        among = _covered([best], rows, among)
    return rule


def learn_rules(
    rows: dict[str, np.ndarray], bad: np.ndarray, max_rules: int = 12, max_conditions: int = 4, min_precision: float = 0.9, seed: int = 7
) -> list[list[Condition]]:
    """Ordered rules, each a conjunction, that recognise bad documents.

    Two thirds of the documents grow rules, the rest prune and judge them. A
    rule that is less precise than ``min_precision`` there ends the search.
    """
    grows = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left = np.ones(len(bad), bool)
    rules: list[list[Condition]] = []
    while len(rules) < max_rules and (left & grows & bad).any():
        rule = _grow(rows, bad, left & grows, max_conditions)
        if not rule:
            break

        def worth(length: int) -> float:
            inside = _covered(rule[:length], rows, left & ~grows)
            p, n = (inside & bad).sum(), (inside & ~bad).sum()
            return (p - n) / (p + n) if p + n else -1.0

        rule = rule[: max(range(1, len(rule) + 1), key=lambda k: (worth(k), -k))]
        judged = _covered(rule, rows, left & ~grows)
        if not judged.any() or bad[judged].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~_covered(rule, rows, left)
    return rules


def decision_list(rules: list[list[Condition]], columns: dict[str, Column]) -> Column:
    """The number of the first rule that fits, from 1; null where none does."""
    chosen = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        fits = F.lit(True)
        for c in rule:
            fits = fits & (columns[c.feature] > c.threshold if c.above else columns[c.feature] <= c.threshold)
        chosen = F.when(fits, F.lit(number)).otherwise(chosen)
    return chosen


def fit_rules(statistics: DataFrame, labels: DataFrame, max_rows: int = 50_000, id_column: str = "doc_id", label_column: str = "quality") -> list[list[Condition]]:
    """Learn rules from the statistics of labelled documents (label 0: bad).

    At most ``max_rows`` of them, chosen by a hash of the id, reach the driver;
    each is a handful of numbers. Rows without a label are left out. With fewer
    than two kinds of label there are no rules.
    """
    known = labels.select(labels[id_column].alias("id"), labels[label_column].alias("label")).where("label is not null").dropDuplicates(["id"])
    sample = (
        statistics.join(known, "id")
        .select(F.xxhash64("id").alias("order"), "label", *[c.cast("double").alias(n) for n, c in features().items()])
        .orderBy("order", *features())
        .limit(max_rows)
        .toPandas()
    )
    return learn_rules({name: sample[name].to_numpy() for name in features()}, (sample["label"] == 0).to_numpy(bool))
