"""Removing passages that repeat across a corpus, by prefix-free parsing.

Triggers of a rolling hash cut every text into phrases that overlap, so that
each string of the sought length lies in exactly one phrase, and equal strings
lie in phrases of the same trigger at the same distance from it. Most phrases of a corpus
are unique, and most of the others are copies of whole phrases: the parse, sorted by
trigger, phrase and place, settles both. Only the distinct phrases of a trigger that
has several are left. They are the dictionary; its suffixes are sorted, cut to
the sought length, and equal neighbours in that order are repeats, of which the parse
knows the first in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexflow.llm.tables import saved, utf8

LENGTH = 100
TRIGGER = 32  # bytes under the rolling hash, a power of two below the sought length
PIECE = 1 << 19  # bytes parsed at once; positions must fit the low bits of the keys below
SORTED_TOGETHER = 8_000  # phrases whose suffixes one task sorts
HOT_TRIGGER = 20_000  # distinct phrases from which a trigger's suffixes are sorted by Spark
SAMPLED = 64  # one document in so many shows which triggers are common
COMMON_TRIGGERS = 10_000  # at most so many are
_POSITION = np.uint64((1 << 20) - 1)


def rolling_hashes(data: np.ndarray, k: int) -> np.ndarray:
    """A well-mixed hash of the ``k`` bytes from each position on."""
    hashes, n, base = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while n < k:
        hashes = hashes[:-n] * np.uint64(base) + hashes[n:]
        n, base = 2 * n, base * base % (1 << 64)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def parse(data: np.ndarray, ends: np.ndarray, length: int, trigger: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of joined texts: first position, number of strings that start in it, and trigger.

    The trigger of a string is the smallest rolling hash in it, the leftmost of
    equal ones; neighbouring strings with the same trigger form a phrase.
    ``ends`` has the end of the text that each byte belongs to.
    """
    if len(data) < length:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    hashes = rolling_hashes(data, trigger)
    lowest, n, width = hashes & ~_POSITION | np.arange(len(hashes), dtype=np.uint64), 1, length - trigger + 1
    while 2 * n <= width:
        lowest, n = np.minimum(lowest[:-n], lowest[n:]), 2 * n
    if n < width:
        lowest = np.minimum(lowest[: len(lowest) - (width - n)], lowest[width - n :])
    whole = np.arange(len(lowest)) + length <= ends[: len(lowest)]
    first = whole & np.append(True, (lowest[1:] != lowest[:-1]) | ~whole[:-1])
    starts = np.flatnonzero(first)
    counts = np.add.reduceat(whole, starts) if len(starts) else starts
    return starts, counts, hashes[(lowest[starts] & _POSITION).astype(np.int64)]


def parse_texts(texts: list[bytes], length: int, trigger: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Phrases of many texts: text number, start in it, number of strings, trigger, and a hash of the phrase."""
    parts = [(i, at, t[at : at + PIECE + length - 1]) for i, t in enumerate(texts)
             for at in range(0, max(len(t) - length + 1, 0), PIECE)]
    while parts:
        total = take = 0
        while take < len(parts) and (not take or total + len(parts[take][2]) <= PIECE):
            total += len(parts[take][2])
            take += 1
        now, parts = parts[:take], parts[take:]
        joined, sizes = b"".join(p[2] for p in now), np.array([len(p[2]) for p in now])
        ends = np.cumsum(sizes)
        starts, counts, triggers = parse(np.frombuffer(joined, np.uint8), np.repeat(ends, sizes), length, trigger)
        of = np.searchsorted(ends, starts, side="right")
        phrases = [xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in zip(starts.tolist(), (starts + counts + length - 1).tolist(), strict=True)]
        yield (np.array([p[0] for p in now])[of], starts - (ends - sizes)[of] + np.array([p[1] for p in now])[of], counts,
               triggers.view(np.int64), np.array(phrases, np.uint64).view(np.int64))


def _phrases(batches: Iterator[pa.RecordBatch], length: int, trigger: int) -> Iterator[pa.RecordBatch]:
    """The parse of each batch of texts, with the copies that the batch itself shows settled.

    A passage that very many documents share thus reaches the task of its trigger
    once a batch; the settled copies are spread over all tasks instead.
    """
    for batch in batches:
        batch = batch.take(pa.array(np.argsort(batch["doc"].to_numpy(), kind="stable")))
        parts = list(parse_texts(utf8(batch["text"]), length, trigger))
        if not parts:
            continue
        of, start, n, mark, phrase = map(np.concatenate, zip(*parts, strict=True))
        order = np.argsort(phrase, kind="stable")
        settled = np.zeros(len(order), bool)
        settled[order[1:]] = phrase[order[1:]] == phrase[order[:-1]]
        doc, place = batch["doc"].to_numpy()[of], start * length + n
        spread = (doc * 1_000_003 + place) * 0x5851F42D4C957F2D
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.where(settled, spread, mark), phrase, doc, place, settled)],
                                         names=["mark", "phrase", "doc", "place", "settled"])


PHRASES = "mark long, phrase long, doc long, place long, settled boolean"


def repeated_suffixes(table: pa.Table, length: int) -> pa.Table:
    """Sort the suffixes of phrases, cut to ``length``, and return the stretches that start earlier elsewhere too."""
    table = table.sort_by([("doc", "ascending"), ("start", "ascending")])
    phrases = table["phrase"].to_pylist()
    sizes = np.array([len(p) for p in phrases])
    counts = sizes - length + 1
    row = np.repeat(np.arange(len(phrases)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    flat = np.frombuffer(b"".join(phrases), np.uint8)
    suffixes = np.lib.stride_tricks.sliding_window_view(flat, length)[(np.cumsum(sizes) - sizes)[row] + offset]
    suffixes = np.ascontiguousarray(suffixes).view(f"S{length}").ravel()
    order = np.argsort(suffixes, kind="stable")  # equal suffixes stay in the order of the corpus
    again = np.zeros(len(order), bool)
    again[order[1:]] = suffixes[order[1:]] == suffixes[order[:-1]]
    first = again & ~np.append(False, again[:-1] & (row[1:] == row[:-1]))
    last = again & ~np.append(again[1:] & (row[1:] == row[:-1]), False)
    start = table["start"].to_numpy()
    return pa.table({"doc": table["doc"].take(pa.array(row[first])), "start": start[row[first]] + offset[first],
                     "end": start[row[last]] + offset[last] + length})


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows with ``doc``, and each document's ``doc`` and ``text`` once; ``doc`` is a number that orders the documents and tells them apart.

    It is the id itself unless ids are null or repeat. Then rows equal in id and
    text count as one document, and others are ordered by text hash.
    """
    clashes = docs.groupBy("id").count().where("count > 1 or id is null")
    if clashes.isEmpty():
        return (docs := docs.withColumn("doc", F.col("id"))), docs.select("doc", "text")
    print_ = F.xxhash64(F.coalesce("text", F.lit("")))
    order = [F.col("id").asc_nulls_last(), F.col("print")]
    rows = saved(docs.select("id", print_.alias("print")).distinct(), "repeats-rows")
    numbers = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.col("id").alias("of"), "print", F.monotonically_increasing_id().alias("doc")), "repeats-numbers")
    docs = docs.join(numbers, F.col("id").eqNullSafe(F.col("of")) & (print_ == F.col("print"))).select("id", "text", "doc")
    return docs, docs.select("doc", "text").dropDuplicates(["doc"])


def common_triggers(texts: DataFrame, length: int = LENGTH, trigger: int = TRIGGER, sampled: int = SAMPLED) -> DataFrame:
    """Triggers that hold a large part of all phrases, as the column ``common``: fewer than ``COMMON_TRIGGERS`` rows.

    One line in ever different surroundings makes such a trigger. Which are found
    decides only how phrases spread over tasks, never what is removed.
    """
    some = texts.where(F.pmod(F.xxhash64("doc"), F.lit(sampled)) == 0)
    marks = some.mapInArrow(lambda b: _phrases(b, length, trigger), PHRASES).where("not settled").groupBy("mark").count()
    marks = saved(marks, "repeats-sample")
    total = marks.agg(F.sum("count")).first()[0] or 0
    return marks.where(F.col("count") > max(total / COMMON_TRIGGERS, 16)).select(F.col("mark").alias("common"))


def _kept(text: Column, ranges: Column) -> Column:
    """Cut ranges out of a text: ``n_removed``, ``n_spans`` and the bytes ``kept``."""

    @F.arrow_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        out = []
        for t, spans in zip(utf8(texts), cuts.to_pylist(), strict=True):
            kept, at, n = [], 0, 0
            for s in sorted(spans or (), key=lambda s: s["start"]):
                if s["start"] > at or not n:
                    kept.append(t[at : s["start"]])
                    n += 1
                at = max(at, s["end"])
            out.append((len(t) - sum(map(len, kept)) - len(t[at:]), n, b"".join([*kept, t[at:]])))
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(
            zip(*out, strict=True) if out else ((), (), ()), (pa.int64(), pa.int64(), pa.binary()), strict=True)],
            names=["n_removed", "n_spans", "kept"])

    return cut(text, ranges)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   trigger: int = TRIGGER, hot_trigger: int = HOT_TRIGGER, sampled: int = SAMPLED) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same
    one. Texts are taken as UTF-8 bytes, null as empty; matches stay within a
    document and are judged on the texts as given. Rows without an id come
    last; rows equal in id and text count as one document. Ids are numbers.

    Columns: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed), ``kept`` (bytes).
    """
    docs, texts = _numbered(docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")))

    parsed = texts.mapInArrow(lambda b: _phrases(b, length, trigger), PHRASES)
    # The phrases of a common trigger are spread by phrase; it certainly has several.
    common = F.broadcast(common_triggers(texts, length, trigger, sampled))
    parsed = parsed.join(common, F.col("mark") == F.col("common"), "left").withColumn("part", F.when(F.col("common").isNotNull(), F.col("phrase")))
    together = Window.partitionBy("mark", "part")
    copy = F.col("settled") | F.lag("phrase").over(together.orderBy("phrase", "doc", "place")).eqNullSafe(F.col("phrase"))
    marked = parsed.withColumn("copy", copy).withColumn(
        "several", F.col("common").isNotNull() | (F.min("phrase").over(together) != F.max("phrase").over(together)))
    start, n = F.floor(F.col("place") / length), F.col("place") % length
    found = saved(marked.where("copy or several").select("mark", "doc", start.alias("start"), n.alias("n"), "copy"), "repeats-phrases")
    copies = found.where("copy").select("doc", "start", (F.col("start") + F.col("n") + length - 1).alias("end"))

    rest = found.where("not copy")
    marks = saved(rest.groupBy("mark").agg(F.count("*").alias("phrases")), "repeats-marks")
    total = marks.agg(F.sum("phrases")).first()[0] or 0
    places = rest.join(marks, "mark").withColumn("hot", F.col("phrases") > hot_trigger).groupBy("doc").agg(
        F.collect_list(F.struct("mark", "start", "n", "hot")).alias("places"))
    dictionary = saved(texts.join(places, "doc").select("doc", F.col("text").cast("binary").alias("bytes"), F.explode("places").alias("p")).select(
        "doc", "p.*", F.substring("bytes", F.col("p.start").cast("int") + 1, (F.col("p.n") + length - 1).cast("int")).alias("phrase")), "repeats-dictionary")
    bucket = F.pmod(F.xxhash64("mark"), F.lit(max(1, -(-total // SORTED_TOGETHER))))
    sorted_ = dictionary.where("not hot").select("doc", "start", "phrase", bucket.alias("bucket")).groupBy("bucket").applyInArrow(
        lambda t: repeated_suffixes(t, length), "doc long, start long, end long")
    at = F.explode(F.sequence(F.lit(0), F.col("n").cast("int") - 1)).alias("at")
    suffixes = dictionary.where("hot").select("doc", "start", "phrase", at).select(
        "doc", (F.col("start") + F.col("at")).alias("start"), F.substring("phrase", F.col("at") + 1, F.lit(length)).alias("suffix"))
    first = suffixes.groupBy(F.col("suffix").alias("of")).agg(F.min(F.struct("doc", "start")).alias("first"))
    later = suffixes.join(first, F.col("suffix") == F.col("of")).where(F.struct("doc", "start") != F.col("first"))
    spread = later.select("doc", "start", (F.col("start") + length).alias("end"))

    ranges = saved(copies.union(sorted_).union(spread).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("ranges")), "repeats-ranges")
    return docs.join(ranges, "doc", "left").withColumn("cut", _kept(F.col("text"), F.col("ranges"))).select(
        F.col("id").alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"), "cut.*")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated passages of 100 bytes leaves of every document."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
