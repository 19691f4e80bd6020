"""Feed summaries and partition layouts against plain Python counts."""

import datetime as dt
from collections import Counter, defaultdict

from indexflow.jobs import feeds, loads


def _changes(spark, tables):
    return [r.asDict() for r in spark.read.parquet(f"{tables}/doc_changes.parquet").collect()]


def test_redelivered(spark, tables):
    rows = defaultdict(list)
    for r in _changes(spark, tables):
        rows[r["target_index"]].append(r["change_id"])
    want = {k: (len(v), len(set(v)), len(v) - len(set(v))) for k, v in rows.items()}
    got = {r.target_index: (r.n_rows, r.n_changes, r.n_redelivered) for r in feeds.redelivered_changes(spark, tables).collect()}
    assert got == want


def test_lateness(spark, tables):
    delays = defaultdict(list)
    for r in _changes(spark, tables):
        delays[r["target_index"]].append((r["ingest_time"] - r["event_time"]) / dt.timedelta(seconds=1))
    for r in feeds.change_feed_lateness(spark, tables).collect():
        d = sorted(delays[r.target_index])
        assert r.n_rows == len(d)
        assert r.n_late == sum(1 for x in d if x > feeds.LATE_AFTER_SECONDS)
        assert abs(r.max_delay_s - d[-1]) < 1e-6
        assert d[0] <= r.p50_delay_s <= d[-1] and r.p50_delay_s <= r.p99_delay_s


def test_partition_layout(spark, tables):
    flags = Counter(r.flag for r in spark.read.parquet(f"{tables}/records.parquet").select("flag").collect())
    name = {True: "flag=true", False: "flag=false", None: "flag=__HIVE_DEFAULT_PARTITION__"}
    got = {r.folder: (r.n_rows, r.n_files) for r in loads.index_partition_layout(spark, tables).collect()}
    assert {k: v[0] for k, v in got.items()} == {name[k]: n for k, n in flags.items()}
    assert all(1 <= files <= 8 for _rows, files in got.values())
