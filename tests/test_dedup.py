import numpy as np

from weft.streaming.dedup import merge_intervals, seen_mask


def test_intervals_brute_force():
    rng = np.random.default_rng(7)
    starts = ends = np.array([], dtype=np.int64)
    seen = set()
    for _ in range(200):
        batch = rng.integers(0, 400, size=rng.integers(1, 30))
        mask = seen_mask(starts, ends, batch)
        assert mask.tolist() == [int(x) in seen for x in batch]
        fresh = np.unique(batch[~mask])
        starts, ends = merge_intervals(starts, ends, fresh)
        seen |= set(fresh.tolist())
        covered = {o for s, e in zip(starts.tolist(), ends.tolist()) for o in range(s, e + 1)}
        assert covered == seen
        assert all(s2 > e1 + 1 for e1, s2 in zip(ends[:-1].tolist(), starts[1:].tolist()))
    assert len(starts) < len(seen)
