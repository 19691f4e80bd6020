"""Mixing sources to target weights by entropy balancing.

Each source has a token target, and the mix shall have documents as long as the
corpus has, though its sources differ in that. Among all rates at which documents
could be repeated, entropy balancing picks those closest to one (in relative entropy,
counted per token) that meet these constraints. The solution tilts every document by
the exponential of its source's multiplier and of its length times another, up to
the largest rate allowed, and Newton's method on the convex dual finds the
multipliers. The dual needs only the words of each source by length class, which Spark
sums over all documents. Rates are then rounded to whole copies so that the error is
carried from one document to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexflow.llm.tables import WORD, packed, saved

MAX_REPEATS = 3
NEWTON_STEPS = 40
MOST_TILT = 1.0  # documents e times as long are taken at most e times as often, or as rarely
ROUNDED_TOGETHER = 5_000  # documents of one source among which a rounding error is carried
ROUNDED = ["id", "source", "text", "size", "rows", "source_size", "target", "copies"]


def capped_targets(sources: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Share the sum of all ``source_size`` by ``weight``, at most ``max_repeats`` times a source's size.

    What a source cannot take is shared again by weight among the others, until
    no target exceeds its limit. Adds the column ``target``.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, -1
    while True:
        full = F.col("weight") * level >= limit
        row = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if row[2] == before or not row[1]:
            break
        before, level = row[2], (total - (row[0] or 0.0)) / row[1]
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit) if row[1] else limit)


def length_class(size: Column) -> Column:
    """The logarithm of a number of words, to a quarter."""
    return F.round(F.log(F.greatest(size, F.lit(1))) * 4) / 4


def _totals(lengths: Column, scale: Column, tilt: Column, mean: Column, most: float) -> Column:
    """Words that a source gives at a scale, and of those below the limit: their sum, and with the length once and twice."""
    def add(sums: Column, part: Column) -> Column:
        far = part["length"] - mean
        rate = scale * F.exp(tilt * far)
        taken = part["words"] * F.least(rate, F.lit(most))
        free = F.when(rate < most, taken).otherwise(0.0)
        return F.struct(*(value.alias(name) for name, value in (
            ("taken", sums["taken"] + taken), ("moment", sums["moment"] + taken * far), ("free", sums["free"] + free),
            ("once", sums["once"] + free * far), ("twice", sums["twice"] + free * far * far))))

    return F.aggregate(lengths, F.struct(*(F.lit(0.0).alias(n) for n in ("taken", "moment", "free", "once", "twice"))), add)


def scale_to_target(lengths: Column, target: Column, tilt: Column, mean: Column, most: float = MAX_REPEATS) -> Column:
    """The exponential of a source's multiplier, given the tilt by length.

    What a source gives grows with the scale along a bent line that only flattens,
    so Newton's steps from below never pass the target, and each one that does not
    reach it passes a bend: there is one for each length class.
    """
    def step(scale: Column, _: Column) -> Column:
        # At zero, where nothing is taken yet, the slope is that of a tiny scale.
        at = F.greatest(scale, F.lit(1e-9))
        sums = _totals(lengths, at, tilt, mean, most)
        return F.when(sums["free"] > 0, at + (target - sums["taken"]) * at / sums["free"]).otherwise(at)

    return F.when(target > 0, F.aggregate(F.sequence(F.lit(0), F.size(lengths)), F.lit(0.0), step)).otherwise(0.0)


def balance(sources: DataFrame, mean: float, most: float = MAX_REPEATS) -> float:
    """The tilt by length at which the mix has the documents' mean length, by Newton's method on the dual.

    Each step solves the multipliers of all sources for the tilt, and sums what is
    left of the gradient and the curvature over them. Sums are exact, so that reruns agree.
    The tilt stays between minus and plus ``MOST_TILT``; if no such tilt balances the lengths, the nearest is taken.
    """
    tilt, low, high = 0.0, -MOST_TILT, MOST_TILT
    for _ in range(NEWTON_STEPS):
        at, middle = F.lit(tilt), F.lit(mean)
        solved = sources.select("lengths", "target", scale_to_target(F.col("lengths"), F.col("target"), at, middle, most).alias("scale"))
        sums = solved.select(_totals(F.col("lengths"), F.col("scale"), at, middle, most).alias("s"))
        exact = lambda c: F.sum(c.cast("decimal(38,3)"))
        bend = F.col("s.twice") - F.when(F.col("s.free") > 0, F.col("s.once") * F.col("s.once") / F.col("s.free")).otherwise(0.0)
        taken, moment, curve = (float(x or 0) for x in sums.agg(
            exact(F.col("s.taken")), exact(F.col("s.moment")), exact(bend)).first())
        if abs(moment) <= 1e-6 * taken:
            break
        low, high = (tilt, high) if moment < 0 else (low, tilt)
        following = tilt - moment / curve if curve > 0 else low - 1
        following = following if low < following < high else (low + high) / 2
        if abs(following - tilt) < 1e-6:
            break
        tilt = following
    return tilt


def round_to_copies(docs: pa.Table) -> pa.Table:
    """Whole copies for documents of one source: from the longest on, each repays the error so far.

    A row stands for ``rows`` equal documents and gets the copies of all of them.
    """
    docs = docs.sort_by([("size", "descending"), ("id", "ascending"), ("text", "ascending")])
    copies, owed, most = [], 0.0, MAX_REPEATS
    for size, rate, rows in zip(*(docs[c].to_pylist() for c in ("size", "rate", "rows")), strict=True):
        owed += size * rate * rows
        n = min(most * rows, max(0, int(owed / size + 0.5))) if size else 0
        owed -= n * size
        copies.append(n)
    return docs.select(ROUNDED[:-1]).append_column("copies", pa.array(copies, pa.int64()))


def _rounded(docs: DataFrame, weights: Sequence[float], id_col: str, text_col: str, source_col: str) -> DataFrame:
    """The columns ``ROUNDED``: one row per id, source and hash of the text, with the copies of all its ``rows`` together."""
    words = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    sizes = saved(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("text"), words.alias("size"))
        .groupBy("id", "source", "text").agg(F.max("size").alias("size"), F.count("*").alias("rows")), "mix-sizes")
    classes = sizes.groupBy("source", length_class(F.col("size")).alias("length")).agg(
        F.sum(F.col("size") * F.col("rows")).alias("words"), F.sum("rows").alias("n"))
    sources = classes.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("length", "words"))).alias("lengths"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    sources = saved(sources.withColumn("weight", F.get(cycle, place % len(weights))), "mix-sources")
    targets = saved(capped_targets(sources), "mix-targets")
    mean = targets.select("source_size", F.inline("lengths")).agg(F.sum(F.col("length") * F.col("words")) / F.sum("words")).first()[0] or 0.0
    tilt = balance(targets, mean)
    scale = scale_to_target(F.col("lengths"), F.col("target"), F.lit(tilt), F.lit(mean))
    rated = saved(targets.withColumn("scale", scale).drop("lengths"), "mix-rates")
    rate = F.least(F.lit(float(MAX_REPEATS)), F.col("scale") * F.exp(F.lit(tilt) * (length_class(F.col("size")) - F.lit(mean))))
    part = F.pmod(F.xxhash64("id", "text"), F.ceil(F.col("n") / ROUNDED_TOGETHER))
    types = (sizes.schema[c].dataType.simpleString() for c in ("id", "source"))
    return (
        sizes.withColumnRenamed("source", "of").join(rated, F.col("of").eqNullSafe(F.col("source"))).drop("of").withColumn("rate", rate)
        .groupBy("source", part.alias("part"))
        .applyInArrow(lambda rows: round_to_copies(rows),
                      "id {}, source {}, text long, size long, rows long, source_size long, target double, copies long".format(*types)))


def _share(copies: str, rows: str, number: str) -> Column:
    """The copies that one of several equal rows gets, by its number from one on."""
    return F.expr(f"cast({copies} div {rows} + if({number} <= {copies} % {rows}, 1, 0) as int)")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How many copies of each document a mix takes so that the sources reach their target weights.

    ``weights`` are given to the sources in the order of their names (null last)
    and repeat. The mix has as many words as the documents have, and no document
    is taken more than three times. Of each source, long or short documents are preferred
    so that the mean (logarithmic) length of the corpus is kept, as far as the limits allow. Null texts have no words; documents without
    words are not taken. Repeated rows count one by one. The same input gives the
    same mix.

    Columns: the id, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``copies``, ``taken`` (words).
    """
    rounded = _rounded(docs, weights, id_col, text_col, source_col).withColumn("number", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    return rounded.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", _share("copies", "rows", "number").alias("copies")
                          ).withColumn("taken", F.col("size") * F.col("copies"))


def take_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> DataFrame:
    """The mixed documents: each row repeated as often as the mix takes it, all columns unchanged.

    Documents without words (null, empty or blank) are not taken; an empty table gives an empty mix.
    """
    rounded = _rounded(docs, weights, id_col, text_col, source_col).where("copies > 0")
    copies = saved(rounded.select(*(F.col(c).alias(f"_{c}") for c in ("id", "source", "text", "rows", "copies"))), "mix-copies")
    row = F.col("row")
    same = row[id_col].eqNullSafe(F.col("_id")) & row[source_col].eqNullSafe(F.col("_source")) & (F.col("_hash") == F.col("_text"))
    hashed = packed(docs).withColumn("_hash", F.xxhash64(row[text_col]))
    # The ids grow with the documents, so they are merged, not broadcast, at every size.
    taken = hashed.join(copies.where("_rows = 1").hint("merge"), same).withColumn("_times", F.col("_copies").cast("int"))
    repeated = copies.where("_rows > 1")
    if not repeated.isEmpty():
        number = F.row_number().over(Window.partitionBy("_id", "_source", "_text").orderBy(F.lit(1)))
        again = hashed.join(repeated.hint("merge"), same).withColumn("_number", number)
        taken = taken.unionByName(again.withColumn("_times", _share("_copies", "_rows", "_number")).drop("_number")).where("_times > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select("row.*")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A mix of all documents in which the sources weigh 5, 2, 1, repeating in name order."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
