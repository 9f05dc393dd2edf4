"""URL filtering by many glob rules at once with a bit-parallel automaton.

All rules are packed side by side into 64-bit masks (Shift-And). One pass over
the characters of a canonical URL advances every rule together, and the
characters of many URLs are processed as arrays.

A pattern is matched against the whole of ``.host./path``, where the dot after
the host is there even without a path: ``*`` stands for any run of characters
without a slash, ``**`` for any run at all, every other character for itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weft.llm.words import LOWER_ASCII, map_arrow


class UrlRule(NamedTuple):
    """A glob with its verdict. ``name`` is reported; ``length`` decides between rules that fit: the longest wins."""

    pattern: str
    verdict: str
    name: str | None
    length: int


def prefix_rule(rule: str, verdict: str) -> UrlRule:
    """A rule ``host/path``: fits the host and all its subdomains where the path starts with the rule's."""
    return UrlRule(f"*.{rule.replace('/', './', 1)}**", verdict, rule, len(rule))


def host_word_rules(word: str) -> list[UrlRule]:
    """Block every host that holds ``word`` between dots, hyphens or its ends (a user name before it aside); yields to every named rule."""
    return [UrlRule(f"*{before}{word}{after}**", "block", None, 0) for before in ".-@" for after in ".-:"]


class GlobAutomaton:
    """Shift-And masks of a list of patterns: one bit for each position of each pattern."""

    def __init__(self, patterns: list[str]):
        parts = [re.findall(rb"\*\*|\*|[^*]", p.encode()) for p in patterns]
        states = sum(len([x for x in p if x[:1] != b"*"]) + 1 for p in parts)
        self.words = max(1, -(-states // 64))
        self.step = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.first = np.zeros(self.words, np.uint64)
        self.final: list[tuple[int, np.uint64]] = []
        state = 0
        for pattern in parts:
            self._set(self.first, state)
            for part in pattern:
                if part[:1] == b"*":
                    for byte in range(256):
                        if part == b"**" or byte != ord("/"):
                            self._set(self.stay[byte], state)
                else:
                    state += 1
                    self._set(self.step[part[0]], state)
            self.final.append((state // 64, np.uint64(1 << state % 64)))
            state += 1

    @staticmethod
    def _set(mask: np.ndarray, state: int) -> None:
        mask[state // 64] |= np.uint64(1 << state % 64)

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """A row for each text, a column for each pattern: whether it fits the whole text."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts), np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        active = np.tile(self.first, (len(texts), 1))
        sizes = -lengths[order]
        for k in range(int(lengths.max(initial=0))):
            count = int(np.searchsorted(sizes, -k, "left"))  # texts longer than k come first
            now, byte = active[:count], data[starts[:count] + k]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            active[:count] = (moved & self.step[byte]) | (now & self.stay[byte])
        found = np.empty((len(texts), len(self.final)), bool)
        for k, (word, bit) in enumerate(self.final):
            found[order, k] = (active[:, word] & bit) != 0
        return found


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for null or a text without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return host.encode().translate(LOWER_ASCII).decode(), path


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow", id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``id``, ``host``, ``path``, ``rule`` and ``verdict`` of each row; URLs that no rule fits get ``default``.

    A URL without a host fits no rule. Repeated rows are judged one by one.
    """
    source = pages.select(pages[id_column].alias("id"), pages[url_column].cast("string").alias("url"))
    ranked = sorted(rules, key=lambda r: -r.length)
    id_type = source.schema["id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton([r.pattern for r in ranked])
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                parts = [split_url(u) for u in batch.column("url").to_pylist()]
                found = automaton.matches([f".{h}.{p}".encode() if h else b"" for h, p in parts])
                best = [ranked[k] if hit else None for k, hit in zip(found.argmax(1), found.any(1))] if ranked else [None] * len(parts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        pa.array([h for h, _ in parts], pa.string()),
                        pa.array([p for _, p in parts], pa.string()),
                        pa.array([r.name if r else None for r in best], pa.string()),
                        pa.array([r.verdict if r else default for r in best], pa.string()),
                    ],
                    ["id", "host", "path", "rule", "verdict"],
                )

    return map_arrow(source, judge, f"id {id_type}, host string, path string, rule string, verdict string")
