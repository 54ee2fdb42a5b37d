"""Results stay exact when one video holds a third of all rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from moderato.operators import keys
from moderato.schemas import COMMENT_SCHEMA


def _skewed_rows(n: int = 3000):
    rng = random.Random(11)
    rows = []
    for i in range(n):
        video = "HOTVIDEO000" if i % 3 == 0 else f"vid{rng.randrange(40):08d}"
        label = rng.choice([0, 1, 2, None, 5])
        when = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rng.randrange(500))
        rows.append((video, when, f"UC{rng.randrange(30):022d}", rng.choice(["a", "b", "c"]),
                     label))
    rows += rows[:50]  # exact repeats
    return rows


def test_primary_key_with_a_hot_video(spark):
    rows = list(dict.fromkeys(_skewed_rows()))
    incoming = spark.createDataFrame(rows, COMMENT_SCHEMA).repartition(5)
    stored = spark.createDataFrame(rows[:100:7], COMMENT_SCHEMA)
    checked = keys.enforce_primary_key(incoming, stored).collect()
    stored_keys = {r[:3] for r in rows[:100:7]}
    def order(r):  # smallest text, then smallest label with nulls last
        return (r[3], r[4] is None, r[4] or 0)

    best = {}
    for r in rows:
        k = r[:3]
        if k not in stored_keys and (k not in best or order(r) < order(best[k])):
            best[k] = r
    accepted = Counter(tuple(r[:5]) for r in checked if r.status == "accepted")
    assert accepted == Counter(best.values())
    assert len(checked) == len(rows)
