"""De-duplication of a message stream with state bounded by gaps, not messages.

A message is identified by ``(topic, partition, offset)``. Keeping every
identity seen (plain ``dropDuplicates``) makes the state grow with the
number of messages. Offsets of a partition form a dense range, so the seen
offsets are kept instead as sorted, disjoint intervals: a run of
consecutive offsets costs one interval however long it is, and only
out-of-order arrivals add intervals until the gaps fill.

Offsets are grouped into buckets of ``bucket_size`` per ``(topic,
partition)``, so the messages of one hot partition spread over many state
groups and tasks. No watermark is used: a copy that arrives days late is
still recognised, and no late message is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

DEFAULT_BUCKET_SIZE = 1 << 20
STATE_SCHEMA = "starts ARRAY<BIGINT>, ends ARRAY<BIGINT>"


def merge_intervals(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray):
    """Add sorted unique ``offsets`` to disjoint sorted intervals ``[start, end]``."""
    all_starts = np.concatenate([starts, offsets])
    all_ends = np.concatenate([ends, offsets])
    order = np.argsort(all_starts, kind="stable")
    all_starts, all_ends = all_starts[order], all_ends[order]
    out_s, out_e = [], []
    for s, e in zip(all_starts.tolist(), all_ends.tolist()):
        if out_e and s <= out_e[-1] + 1:
            if e > out_e[-1]:
                out_e[-1] = e
        else:
            out_s.append(s)
            out_e.append(e)
    return np.array(out_s, dtype=np.int64), np.array(out_e, dtype=np.int64)


def seen_mask(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """True for each offset that lies inside one of the intervals."""
    if len(starts) == 0:
        return np.zeros(len(offsets), dtype=bool)
    idx = np.searchsorted(starts, offsets, side="right") - 1
    inside = idx >= 0
    safe = np.where(inside, idx, 0)
    return inside & (offsets <= ends[safe])


def _new_messages(key, pdfs: Iterator[pd.DataFrame], state: GroupState,
                  columns: list[str]) -> Iterator[pd.DataFrame]:
    if state.exists:
        starts_list, ends_list = state.get
        starts = np.array(starts_list, dtype=np.int64)
        ends = np.array(ends_list, dtype=np.int64)
    else:
        starts = ends = np.array([], dtype=np.int64)
    for pdf in pdfs:
        pdf = pdf.drop_duplicates(subset=["offset"])
        offsets = pdf["offset"].to_numpy(dtype=np.int64)
        fresh = pdf[~seen_mask(starts, ends, offsets)]
        if len(fresh):
            starts, ends = merge_intervals(starts, ends, np.sort(fresh["offset"].to_numpy(dtype=np.int64)))
            yield fresh[columns]
    state.update((starts.tolist(), ends.tolist()))


def distinct_offsets(stream: DataFrame, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Each message of a stream once, tracking seen offsets as intervals per bucket."""
    from weft.session import ship_package

    ship_package(stream.sparkSession)
    columns = stream.columns
    schema: T.StructType = stream.schema

    def new_messages(key, pdfs, state):
        return _new_messages(key, pdfs, state, columns)

    bucketed = stream.withColumn("_bucket", F.floor(F.col("offset") / F.lit(bucket_size)))
    return bucketed.groupBy("topic", "partition", "_bucket").applyInPandasWithState(
        new_messages, schema, STATE_SCHEMA, "append", "NoTimeout")
