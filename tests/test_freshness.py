"""The lag of an index at a moment, against a plain count over all changes."""

import random
from datetime import datetime, timedelta

import pytest

from indexflow.operators.freshness import lag_at

START = datetime(2026, 1, 1)


def _expected(index, moment, changes):
    own = [c for c in changes if index is not None and moment is not None and c[1] == index]
    pending = [c for c in own if c[2] <= moment < c[3]]
    return (max((c[3] for c in own if c[3] <= moment), default=None), len({c[0] for c in pending}),
            min((c[2] for c in pending), default=None))


@pytest.mark.parametrize("slot_seconds", [1, 7, 10_000])
def test_lag_equals_a_plain_count(spark, slot_seconds):
    draw = random.Random(slot_seconds)
    at = lambda: START + timedelta(seconds=draw.randrange(40), microseconds=draw.choice([0, 0, 1, 999_999]))
    changes = [(n, draw.choice(["a", "a", "b", "A", None]), at(), at()) for n in range(150)]  # some arrive before they happen
    changes += draw.choices(changes, k=40)
    requests = [(n, draw.choice(["a", "b", "A", "unknown", None]), draw.choice([at(), at(), at(), None])) for n in range(200)]
    requests += requests[:5]
    feed = spark.createDataFrame(changes, "change_id long, target_index string, event_time timestamp, ingest_time timestamp")
    # Columns named like those that the computation uses stay as they are.
    asked = spark.createDataFrame([(*r, r[0]) for r in requests], "slot long, index string, at timestamp, pending long")
    got = lag_at(asked, feed, "index", "at", slot_seconds).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got), key=key) == sorted(((*r, r[0], *_expected(r[1], r[2], changes)) for r in requests), key=key)


def test_empty_tables(spark):
    feed = spark.createDataFrame([], "change_id long, target_index string, event_time timestamp, ingest_time timestamp")
    asked = spark.createDataFrame([("a", START)], "index_name string, requested_at timestamp")
    assert [tuple(r) for r in lag_at(asked, feed).collect()] == [("a", START, None, 0, None)]
    assert lag_at(asked.limit(0), feed).collect() == []
