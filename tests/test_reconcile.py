"""Reconciliation jobs against an in-memory multiset comparison."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from brute import as_stored_row, keyed_status, multiset_diff
from indexflow.jobs import reconcile
from indexflow.operators.reconcile import except_counts, fingerprint_diff


def _sides(spark, tables):
    records = [r.asDict(recursive=True) for r in spark.read.parquet(f"{tables}/records.parquet").collect()]
    copy = [r.asDict(recursive=True) for r in spark.read.parquet(f"{tables}/indexed_records.parquet").collect()]
    return records, [as_stored_row(r) for r in records], copy


def test_except_and_diff(spark, tables):
    _records, expected, actual = _sides(spark, tables)
    ce, ca, ids = multiset_diff(expected, actual)
    e_only = [k for k in ce if k not in ca]
    a_only = [k for k in ca if k not in ce]
    row = reconcile.roundtrip_except(spark, tables).first()
    assert (row.expected_only, row.actual_only) == (len(e_only), len(a_only))
    got = Counter(tuple(r) for r in reconcile.fingerprint_diff(spark, tables).collect())
    want = Counter([(ids[k], "expected_only") for k in e_only] + [(ids[k], "actual_only") for k in a_only])
    assert got == want


def test_except_all(spark, tables):
    _records, expected, actual = _sides(spark, tables)
    ce, ca, ids = multiset_diff(expected, actual)
    want = Counter()
    for k in set(ce) | set(ca):
        if ce[k] != ca[k]:
            want[(ids[k], "expected_only" if ce[k] > ca[k] else "actual_only", abs(ce[k] - ca[k]))] += 1
    got = Counter(tuple(r) for r in reconcile.roundtrip_except_all(spark, tables).collect())
    assert got == want


def test_keyed_and_summary(spark, tables):
    records, expected, actual = _sides(spark, tables)
    status = keyed_status(*multiset_diff(expected, actual))
    got = {r.record_id: (r.status, r.n_source, r.n_copy) for r in reconcile.keyed_reconcile(spark, tables).collect()}
    assert got == {rid: s for rid, s in status.items() if s[0] is not None}

    # An id whose rows name several indexes counts under each of them.
    names = defaultdict(set)
    for r in records:
        names[r["record_id"]].add(r["_index"])
    want = defaultdict(lambda: [0, 0, 0, 0])
    for rid, (st, ns, _nc) in status.items():
        if ns == 0:
            continue
        for name in names[rid]:
            w = want[name]
            w[0] += 1
            w[1] += st == "missing"
            w[2] += st == "changed"
            w[3] += st == "count_differs"
    got = {r.index_name: [r.n_ids, r.n_missing, r.n_changed, r.n_count_differs]
           for r in reconcile.reconcile_summary_by_index(spark, tables).collect()}
    assert got == dict(want)


def test_sampled_rate_is_exact_below_sample_size(spark, tables):
    _records, expected, actual = _sides(spark, tables)
    ce, ca, _ids = multiset_diff(expected, actual)
    exact = sum(n for k, n in ce.items() if k not in ca) / sum(ce.values())
    row = reconcile.sampled_reconcile_rate(spark, tables).first()
    assert row.sample_rows == len(expected)
    assert math.isclose(row.mismatch_rate, exact)


def test_sampled_rate_on_a_sample(spark):
    from indexflow.operators.reconcile import sampled_mismatch_rate

    expected = spark.range(0, 600_000).select(F.col("id").alias("record_id"), (F.col("id") % 7).alias("v"))
    actual = expected.where(F.col("record_id") % 50 != 0)  # 2% of rows have no copy
    row = sampled_mismatch_rate(expected, actual, sample_rows=200_000).first()
    assert 200_000 <= row.sample_rows < 220_000
    assert abs(row.mismatch_rate - 0.02) / 0.02 < 0.1
    nothing = sampled_mismatch_rate(expected.limit(0), actual, sample_rows=10).first()
    assert tuple(nothing) == (0, 0.0)


def test_repeats_nulls_and_nan(spark):
    # Made-up rows: one repeated on one side only, an all-null row, NaN on both sides.
    schema = "record_id bigint, note string, score double"
    e = spark.createDataFrame([(1, "a", float("nan")), (1, "a", float("nan")), (2, None, None), (3, "x", 1.0)], schema)
    a = spark.createDataFrame([(1, "a", float("nan")), (2, None, None), (3, "x ", 1.0)], schema)
    row = except_counts(e, a.select("score", "note", "record_id"), "record_id").first()
    assert (row.expected_only, row.actual_only) == (1, 1)
    assert sorted(tuple(r) for r in fingerprint_diff(e, a, "record_id").collect()) == [
        (3, "actual_only"), (3, "expected_only")]


def test_maps_and_nested_field_order_do_not_matter(spark):
    # Made-up rows: equal maps built in different orders, and a struct declared in another field order.
    left = spark.sql("SELECT 1 AS record_id, map('b', 2, 'a', 1) AS m, named_struct('y', 1, 'x', 2) AS s")
    right = spark.sql("SELECT 1 AS record_id, map('a', 1, 'b', 2) AS m, named_struct('x', 2, 'y', 1) AS s")
    row = except_counts(left, right, "record_id").first()
    assert (row.expected_only, row.actual_only) == (0, 0)
    changed = spark.sql("SELECT 1 AS record_id, map('a', 1, 'b', 3) AS m, named_struct('x', 2, 'y', 1) AS s")
    row = except_counts(left, changed, "record_id").first()
    assert (row.expected_only, row.actual_only) == (1, 1)
