"""Near-duplicate embeddings by product quantisation.

Unit vectors are assigned to coarse inverted lists; what remains of a vector
after its list's centre is coded per subspace. Two close vectors of different
lists lie on two sides of the plane between the lists' centres, and the nearer of
them is within half the distance sought of it. So a query visits only the lists
whose plane is that near, and each pair is still found, from its nearer side. In a list, table lookups give
the query's distance to each coded vector; those that are too far even after their
coding error are skipped, and the rest are compared by exact cosine. The centres are
fitted on a sample; they steer the search but never lose a pair. Their number
grows with the square root of that of the vectors, so that neither the lists that a
query visits nor the vectors in them grow in proportion.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.llm.components import connected_components
from indexflow.llm.tables import saved

SAMPLE, LIST_SAMPLE = 20_000, 16  # vectors that the centres are fitted on: so many, or so many a list if that is more
CELLS = 1 << 22  # distances to centres that are held at once
SUBSPACES, CODES = 8, 64
BLOCK = 1_024  # vectors of a list that are compared together
BATCH = 1 << 18  # pairs whose exact cosines are computed at once


class Index(NamedTuple):
    """Centres of the lists, and per subspace the centres of what remains."""

    lists: np.ndarray
    books: list[np.ndarray]


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def _slices(rows: int, centres: int) -> list[slice]:
    """Parts of so many rows that their distances to all centres fit into memory."""
    step = max(1, CELLS // max(1, centres))
    return [slice(at, at + step) for at in range(0, rows, step)]


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate([_squared(rows[part], centres).argmin(1) for part in _slices(len(rows), len(centres))])


def beyond(rows: np.ndarray, homes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How far each row is from the plane between its home centre and another one, row by row."""
    gap = others - homes
    return (((homes + others) / 2 - rows) * gap).sum(1) / np.maximum(np.sqrt((gap * gap).sum(1)), 1e-300)


def k_means(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``k`` groups at most, starting from evenly spaced rows."""
    centres = np.unique(rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)], axis=0)
    for _ in range(rounds):
        near = _nearest(rows, centres)
        counts = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def fit_index(sample: np.ndarray, n_lists: int, subspaces: int = SUBSPACES, codes: int = CODES) -> Index:
    """Fit the lists and code books on unit vectors."""
    lists = k_means(sample, n_lists)
    rest = sample - lists[_nearest(sample, lists)]
    return Index(lists, [k_means(part, codes) for part in np.array_split(rest, min(subspaces, rest.shape[1]), axis=1)])


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return rows / np.sqrt((rows * rows).sum(1))[:, None]


def assign(vectors: pa.Array, index: Index, distance: float) -> pa.StructArray:
    """Home list, codes and coding error of each vector, and the lists that its search must visit."""
    rows, between = _unit(vectors), np.sqrt(_squared(index.lists, index.lists))
    homes, visits = [np.zeros(0, np.int64)], [np.zeros((0, len(index.lists)), bool)]
    for part in _slices(len(rows), len(index.lists)):
        far = _squared(rows[part], index.lists)
        homes.append(far.argmin(1))
        visits.append(far - far.min(1, keepdims=True) <= (distance + 1e-9) * between[homes[-1]] + 1e-9)
    home, reach = np.concatenate(homes), np.concatenate(visits)
    rest, codes, error = rows - index.lists[home], [], np.zeros(len(rows))
    for part, book in zip(np.array_split(rest, len(index.books), axis=1), index.books, strict=True):
        d = _squared(part, book)
        codes.append(d.argmin(1).astype(np.uint8))
        error += d.min(1)
    visited = np.nonzero(reach)[1]
    offsets = np.concatenate([[0], np.cumsum(reach.sum(1))])
    return pa.StructArray.from_arrays(
        [pa.array(home, pa.int32()), pa.array([c.tobytes() for c in np.stack(codes, 1)], pa.binary()), pa.array(np.sqrt(error)),
         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(visited, pa.int32()))],
        names=["home", "codes", "error", "visits"])


def compare(table: pa.Table, index: Index, similarity: float, batch: int = BATCH) -> pa.Table:
    """Links between the queries and members of one block of a list.

    A pair of two lists counts where the vector nearer to the plane between them
    asks, a pair of one list where the smaller id does. Per vector: the links found
    for it, weighted by copies, and the smallest id that it is connected with
    inside the block, so that the output is no longer than the input.
    """
    asks = table["asks"].to_numpy()
    queries, members = table.filter(pa.array(asks)), table.filter(pa.array(~asks))
    ids = [t["id"].to_numpy() for t in (queries, members)]
    nodes = np.unique(np.concatenate(ids))
    links, lowest = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    if len(queries) and len(members):
        y, x = (_unit(t["vector"].combine_chunks()) for t in (queries, members))
        codes = np.frombuffer(b"".join(members["codes"].to_pylist()), np.uint8).reshape(len(x), -1)
        here, homes = members["list"][0].as_py(), queries["home"].to_numpy()
        copies = [t["copies"].to_numpy() for t in (queries, members)]
        rest = np.array_split(y - index.lists[here], len(index.books), axis=1)
        looked_up = sum(_squared(part, book)[:, codes[:, s]] for s, (part, book) in enumerate(zip(rest, index.books, strict=True)))
        within = np.sqrt(2 - 2 * similarity) + members["error"].to_numpy() + 1e-6
        q, m = np.nonzero(np.sqrt(looked_up) <= within)
        for at in range(0, len(q), batch):
            a, b = q[at : at + batch], m[at : at + batch]
            linked = ((y[a] * x[b]).sum(1) >= similarity) & (ids[0][a] != ids[1][b])
            a, b = a[linked], b[linked]
            there, centre = index.lists[homes[a]], np.broadcast_to(index.lists[here], (len(a), index.lists.shape[1]))
            mine, other = beyond(y[a], there, centre), beyond(x[b], centre, there)
            first = ids[0][a] < ids[1][b]
            asked = np.where(homes[a] == here, first, (mine < other) | (mine == other) & first)
            a, b = a[asked], b[asked]
            u, v = np.searchsorted(nodes, ids[0][a]), np.searchsorted(nodes, ids[1][b])
            np.add.at(links, u, copies[1][b])
            np.add.at(links, v, copies[0][a])
            if not len(u):
                continue
            # Earlier batches live on as a link from each node to its lowest, which must hold while labels change.
            u, v = np.concatenate([u, np.arange(len(nodes))]), np.concatenate([v, lowest])
            while True:
                low = np.minimum(lowest[u], lowest[v])
                if (lowest[u] == low).all() and (lowest[v] == low).all():
                    break
                for ends in (lowest[u], lowest[v], u, v):
                    np.minimum.at(lowest, ends, low)
                lowest = lowest[lowest]
    return pa.table({"id": nodes, "links": links, "lowest": nodes[lowest]})


def close_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
                  similarity: float = 0.98, sample: int = SAMPLE, lists: int | None = None) -> DataFrame:
    """One row per vector: how many others are as close as ``similarity``, and what it is connected with.

    Only vectors of the same group are compared; a null group links with
    nothing, nor do vectors that are null, empty, zero, or hold a null or a value
    that isn't finite. Vectors of different lengths do not link. Equal vectors are compared once and
    counted in full. Ids are whole numbers; rows without one link with nothing.
    ``lists`` sets the number of inverted lists, by default half the square root of
    the number of vectors; it changes the work, not the result.

    Columns: the id, ``n_links``, ``component_id`` (smallest id reachable), ``kept``.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(group_col).alias("label"))
    # Zeros at the end change no cosine between vectors of one length, so all can share the centres.
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0.0).cast(rows.schema["vector"].dataType.elementType), F.lit(width) - F.size("vector"))
    rows = rows.select("id", F.concat("vector", zeros).alias("vector"), F.when(F.col("label").isNotNull(), F.struct("label", F.size("vector").alias("size"))).alias("group"))
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    usable = F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda v: v != 0), F.lit(False))
    usable &= F.col("group").isNotNull() & F.col("id").isNotNull()
    spark = vectors.sparkSession
    distinct = saved(rows.where(usable).groupBy("group", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    n = distinct.count()
    if not n:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    lists = lists or math.ceil(math.sqrt(n) / 2)
    picked = distinct.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(max(sample, LIST_SAMPLE * lists)).toArrow()
    index = fit_index(_unit(picked["vector"].combine_chunks()), lists)
    distance = float(np.sqrt(2 - 2 * similarity))

    @F.arrow_udf("home int, codes binary, error double, visits array<int>")
    def place(vector: pa.Array) -> pa.Array:
        return assign(vector, index, distance)

    placed = saved(distinct.withColumn("p", place("vector")).select("group", "vector", "id", "copies", "p.*"), "vectors-placed")
    members = placed.select("group", "home", F.col("home").alias("list"), "id", "vector", "copies", "codes", "error", F.lit(False).alias("asks"))
    queries = placed.select("group", "home", F.explode("visits").alias("list"), "id", "vector", "copies", F.lit(None).cast("binary").alias("codes"),
                            F.lit(0.0).alias("error"), F.lit(True).alias("asks"))
    both = members.union(queries)
    parts = lambda asks: F.greatest(F.lit(1), F.ceil(F.count_if(F.col("asks") == asks) / BLOCK)).cast("int")
    sizes = saved(both.groupBy("group", "list").agg(parts(False).alias("m"), parts(True).alias("q")), "vectors-lists")
    # A member block meets every query block of its list: each row goes to its own part and to all parts of the other side.
    own = F.pmod(F.xxhash64("id"), F.when(F.col("asks"), F.col("q")).otherwise(F.col("m"))).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.when(F.col("asks"), F.col("m")).otherwise(F.col("q")) - 1))
    blocks = both.join(sizes, ["group", "list"]).withColumn("own", own).withColumn("other", others)
    keys = ["group", "list", F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")).alias("i"),
            F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")).alias("j")]
    found = saved(blocks.groupBy(*keys).applyInArrow(lambda t: compare(t, index, similarity), "id long, links long, lowest long"), "vectors-links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("lowest").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = distinct.join(links, "id").join(components, F.col("id") == F.col("node"), "left").select(
        "group", "vector", (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    joined = rows.withColumn("key", F.when(usable, F.col("group"))).join(
        saved(classes.withColumnRenamed("group", "key"), "vectors-classes"), ["key", "vector"], "left")
    component = F.coalesce("component", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate embeddings among all of the same label, at a cosine of 0.98 or more."""
    return close_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
