"""Sessions kept by a streaming load, against sessions found in one pass over all changes."""

import random
from datetime import datetime, timedelta

import pytest

from indexflow import StageFailure, compact_index, read_index
from indexflow.jobs.streams import run_to_end
from indexflow.streaming.sessions import start_session_load

START = datetime(2026, 1, 1)
GAP = timedelta(hours=2)
SCHEMA = "id long, doc string, at timestamp"


def _sessions(changes):
    found = []
    for _, doc, at in sorted(set(changes), key=lambda c: (str(c[1]), c[2] or START)):
        if at is None:
            continue
        if found and found[-1][0] == doc and at - found[-1][2] <= GAP:
            found[-1] = (doc, found[-1][1], at, found[-1][3] + 1)
        else:
            found.append((doc, at, at, 1))
    return sorted(found, key=str)


def _stream(spark, folder, target, **kwargs):
    changes = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")
    run_to_end(start_session_load(spark, changes, target, key="doc", time="at", gap=GAP, distinct_by="id",
                                  trigger={"availableNow": True}, state_partitions=2, **kwargs))


def _read(spark, target):
    return sorted((tuple(r) for r in read_index(spark, target).collect()), key=str)


def test_late_changes_join_sessions(spark, workdir):
    hour = lambda h, us=0: START + timedelta(hours=h, microseconds=us)
    arrivals = [
        [(1, "a", hour(0)), (2, "a", hour(4)), (3, "b", hour(0)), (4, "b", hour(2, 1))],
        [(5, "a", hour(2)), (1, "a", hour(0))],  # exactly one gap from both sessions of a, and a copy
        [(6, "a", hour(-1)), (7, "b", hour(9))],  # the session gets an earlier start
    ]
    expected = [
        [("a", hour(0), hour(0), 1), ("a", hour(4), hour(4), 1), ("b", hour(0), hour(0), 1), ("b", hour(2, 1), hour(2, 1), 1)],
        [("a", hour(0), hour(4), 3), ("b", hour(0), hour(0), 1), ("b", hour(2, 1), hour(2, 1), 1)],
        [("a", hour(-1), hour(4), 4), ("b", hour(0), hour(0), 1), ("b", hour(2, 1), hour(2, 1), 1), ("b", hour(9), hour(9), 1)],
    ]
    for n, (rows, sessions) in enumerate(zip(arrivals, expected, strict=True)):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{workdir}/feed/{n}")
        _stream(spark, f"{workdir}/feed", f"{workdir}/t")  # each time a restart from the checkpoint
        assert _read(spark, f"{workdir}/t") == sessions
    compact_index(spark, f"{workdir}/t", f"{workdir}/compacted")
    assert _read(spark, f"{workdir}/compacted") == expected[-1]
    with pytest.raises(StageFailure, match="checkpoint"):
        _stream(spark, f"{workdir}/feed", f"{workdir}/t", checkpoint_location=f"{workdir}/other")


@pytest.mark.parametrize("files", [1, 5])
def test_any_order_and_split_gives_the_same_sessions(spark, workdir, files):
    draw = random.Random(files)
    changes = [(n, draw.choice(["a", "b", "b", "B", "", None]), draw.choice([None] + 9 * [START + timedelta(minutes=draw.randrange(-9_000, 9_000))]))
               for n in range(400)]
    delivered = changes + draw.choices(changes, k=100)
    draw.shuffle(delivered)
    for n in range(files):
        spark.createDataFrame(delivered[n::files], SCHEMA).coalesce(1).write.parquet(f"{workdir}/feed/{n}")
    _stream(spark, f"{workdir}/feed", f"{workdir}/t")
    assert _read(spark, f"{workdir}/t") == _sessions(changes)
