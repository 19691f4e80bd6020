"""Epoch-millisecond encoding, documents, fingerprints and column helpers."""

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from brute import as_stored_row
from indexflow.functions.documents import align_columns, cast_all_to_string, drop_reserved
from indexflow.functions.temporal import from_epoch_millis, to_epoch_millis
from indexflow.jobs import encoding
from indexflow.operators.reconcile import canonical_json, row_fingerprint


def test_temporal_to_epoch_millis(spark, tables):
    got = sorted((tuple(r) for r in encoding.temporal_to_epoch_millis(spark, tables).collect()), key=repr)
    want = []
    for r in spark.read.parquet(f"{tables}/records.parquet").collect():
        s = as_stored_row(r.asDict(recursive=True))
        want.append((r.record_id, s["day"], s["ts"], s["history"]))
    assert got == sorted(want, key=repr)


def test_decode_then_encode_gives_input(spark, tables):
    decoded = encoding.epoch_millis_to_temporal(spark, tables)
    back = to_epoch_millis(decoded)
    original = spark.read.parquet(f"{tables}/indexed_records.parquet").select("record_id", "day", "ts", "history")
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_floor_before_1970_and_nested(spark):
    df = spark.createDataFrame(
        [(dt.datetime(1969, 12, 31, 23, 59, 59, 998500, tzinfo=dt.timezone.utc), dt.date(1950, 1, 2))],
        "ts timestamp, d date",
    ).select("ts", "d", F.array("ts", F.lit(None).cast("timestamp")).alias("h"), F.struct("ts", "d").alias("s"))
    row = to_epoch_millis(df).first()
    assert row.ts == -2 and row.h == [-2, None] and row.s.ts == -2
    assert row.d == (dt.date(1950, 1, 2) - dt.date(1970, 1, 1)).days * 86_400_000
    back = from_epoch_millis(to_epoch_millis(df), df.schema).first()
    assert back.d == dt.date(1950, 1, 2) and back.s.d == dt.date(1950, 1, 2)
    assert back.ts.microsecond == 998000


def test_rows_to_json_round_trip(spark, tables):
    catalog = {r.index_name: r.asDict() for r in spark.read.parquet(f"{tables}/doc_indexes.parquet").collect()}
    for r in encoding.rows_to_json(spark, tables).collect():
        doc = json.loads(r.doc)
        row = catalog[r.index_name]
        assert list(doc) == [k for k, v in row.items() if v is not None]
        for k, v in doc.items():
            if k == "created_at":
                assert dt.datetime.fromisoformat(v).replace(tzinfo=None) == row[k]
            else:
                assert v == row[k]


def test_fingerprint_laws(spark, tables):
    copy = spark.read.parquet(f"{tables}/indexed_records.parquet")
    fp = encoding.row_fingerprint(spark, tables)
    rows = fp.collect()
    assert all(len(r.fingerprint) == 128 for r in rows) and len(rows) == copy.count()
    reordered = copy.select(*reversed(copy.columns)).withColumn("extra", F.lit(None).cast("string"))
    again = reordered.select("record_id", row_fingerprint(reordered).alias("fingerprint"))
    assert fp.exceptAll(again).count() == 0
    one = copy.limit(1)
    text = one.select(canonical_json(one).alias("j")).first().j
    assert one.select(row_fingerprint(one)).first()[0] == hashlib.sha512(text.encode()).hexdigest()
    changed = copy.withColumn("qty", F.coalesce(F.col("qty"), F.lit(0)) + 1)
    assert changed.select(row_fingerprint(changed)).intersect(copy.select(row_fingerprint(copy))).count() == 0


def test_drop_reserved_is_exact_and_top_level(spark):
    # Made-up frame with the reserved name, a case variant and a nested field of that name.
    df = spark.createDataFrame([(1, "a", "b", (2,))], "id int, _index string, x string, nested struct<_index:int>")
    out, drop = drop_reserved(df)
    assert out.columns == ["id", "x", "nested"] and drop == {"Unsupported": ["_index"]}
    df2 = spark.createDataFrame([(1, "A")], "id int, _INDEX string")
    out2, drop2 = drop_reserved(df2)
    assert out2.columns == ["id", "_INDEX"] and drop2 == {}


def test_align_and_cast(spark, tables):
    records = spark.read.parquet(f"{tables}/records.parquet")
    aligned = align_columns(records, ["seq", "record_id", "note", "qty"])
    assert aligned.columns == ["seq", "record_id", "note", "qty"]
    with pytest.raises(ValueError):
        align_columns(records, ["Seq"])
    text = cast_all_to_string(records)
    assert text.columns == records.columns and all(t == "string" for _, t in text.dtypes)
    assert text.count() == records.count()


def test_wall_clock_times_ignore_the_session_zone(spark):
    from pyspark.sql.types import TimestampNTZType

    from indexflow.functions.temporal import decode, encode

    # 02:30 on 2026-03-08 does not exist in New York; as a wall-clock value it must survive anyway.
    texts = ["2026-03-08 02:30:00.123456", "1969-12-31 23:59:59.998500", "1950-06-01 12:00:00"]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Kolkata", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(t,) for t in texts], "s string").select(F.to_timestamp_ntz("s").alias("ts"))
            ms = df.select("ts", encode(F.col("ts"), TimestampNTZType()).alias("ms"))
            rows = ms.select("ts", "ms", decode(F.col("ms"), TimestampNTZType()).alias("back")).collect()
            for r in rows:
                want = (r.ts - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
                assert r.ms == want, zone
                assert r.back == dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=want), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
