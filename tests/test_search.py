"""Search-response parsing against Python's json module."""

import math

from pyspark.sql import functions as F

from brute import flatten_hits, ok_hits, response_summary
from indexflow.functions.search import parse_body
from indexflow.jobs import search


def _responses(spark, tables):
    return [(r.response_id, r.body) for r in spark.read.parquet(f"{tables}/search_responses.parquet").collect()]


def test_hits_count(spark, tables):
    got = {r.response_id: r.n_hits for r in search.search_hits_count(spark, tables).collect()}
    expected = {rid: (None if ok_hits(b) is None else len(ok_hits(b))) for rid, b in _responses(spark, tables)}
    assert got == expected


def test_hits_flatten(spark, tables):
    got = sorted(tuple(r) for r in search.search_hits_flatten(spark, tables).collect())
    assert got == sorted(flatten_hits(_responses(spark, tables)), key=lambda t: (t[0], t[1]))


def test_hits_per_index(spark, tables):
    per = {}
    for rid, pos, idx, *_rest in flatten_hits(_responses(spark, tables)):
        per.setdefault(idx, []).append(rid)
    scores = {}
    for rid, pos, idx, _id, score, *_r in flatten_hits(_responses(spark, tables)):
        if score is not None:
            scores.setdefault(idx, []).append(score)
    for r in search.search_hits_per_index(spark, tables).collect():
        assert r.n_hits == len(per[r.hit_index])
        assert r.n_responses == len(set(per[r.hit_index]))
        s = scores.get(r.hit_index)
        assert (r.avg_score is None) if not s else math.isclose(r.avg_score, sum(s) / len(s))
    assert len(per) == search.search_hits_per_index(spark, tables).count()


def test_response_summary(spark, tables):
    got = sorted(tuple(r) for r in search.search_response_summary(spark, tables).collect())
    assert got == sorted(response_summary(_responses(spark, tables)))


def test_unknown_ids(spark, tables):
    ids = {str(r.record_id) for r in spark.read.parquet(f"{tables}/records.parquet").select("record_id").collect()}
    expected = sorted((rid, pos, doc) for rid, pos, _i, doc, *_r in flatten_hits(_responses(spark, tables))
                      if doc not in ids)
    got = sorted(tuple(r) for r in search.search_hits_unknown_ids(spark, tables).collect())
    assert got == expected


def test_odd_bodies(spark):
    # Made-up response bodies: padded, cut off, an error page, a bare list and a total as a number.
    bodies = [
        (1, ' \n{"hits": {"total": 3, "hits": [{"_id": "1", "_index": "a", "_score": null}]}}\n '),
        (2, '{"hits": {"total": {"value": 9, "relation": "gte"}, "hits": [{"_id": "2"'),
        (3, '{"error": {"type": "index_not_found"}, "status": 404}'),
        (4, '[1, 2]'),
        (5, None),
        (6, '{"hits": {"hits": {}}, "timed_out": true}'),
    ]
    df = spark.createDataFrame(bodies, "response_id bigint, body string")
    from indexflow.functions.search import response_summary as summarise

    got = sorted(tuple(r) for r in summarise(df).collect())
    assert got == sorted(response_summary(bodies))


def test_stale_hits(spark, tables):
    import datetime as dt

    records = {}
    for r in spark.read.parquet(f"{tables}/records.parquet").collect():
        ts = r.ts
        if ts is not None and ts.tzinfo is None:
            ts = ts.replace(tzinfo=dt.timezone.utc)
        ms = None if ts is None else (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1)
        records.setdefault(str(r.record_id), []).append({"qty": r.qty, "flag": r.flag, "note": r.note, "ts": ms})
    want = []
    for rid, body in _responses(spark, tables):
        for pos, h in enumerate(ok_hits(body) or []):
            src = h.get("_source") if isinstance(h.get("_source"), dict) else {}
            rows = records.get(h.get("_id"))
            if not rows:
                want.append((rid, pos, h.get("_id"), "unknown_id"))
            elif not any(all(src[k] == row[k] for k in ("qty", "flag", "note", "ts") if k in src) for row in rows):
                want.append((rid, pos, h.get("_id"), "stale"))
    got = sorted(tuple(r) for r in search.search_hits_stale(spark, tables).collect())
    assert got == sorted(want)


def test_repeated_keys_follow_the_session_setting(spark):
    # A made-up body whose object repeats a key.
    bodies = spark.createDataFrame([('{"a": 1, "a": 2}',)], "body string")
    last = lambda: bodies.select(F.try_variant_get(parse_body(F.col("body")), "$.a", "int")).first()[0]
    assert last() is None
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    try:
        assert last() == 2
    finally:
        spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
