"""The trie of all conversation prefixes: what conversations share, and what caching it would save.

A node is a distinct sequence of first turns. Turns become numbers of a
dictionary, and equal conversations are merged first. Of each conversation only
the part that others share (and one turn more) goes into the trie; the rest is a
chain whose figures follow from its own turns. The sequences are sorted into
range shards, each of which builds a ternary search tree, balanced by inserting
medians first. Neighbouring shards share the nodes on the path between them; each
shard counts only its own part of those, so summing the parts merges them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexflow.llm.tables import saved

SHARD_TURNS = 200_000  # turns that one ternary search tree takes in, about
PREFIX = ["depth", "p", "q"]  # a prefix by its length and two hashes
NODE = ("conv long, depth int, parent long, n long, children long, leaves long, saved long, ended long, "
        "edge binary, above binary")


def ternary_tree(sequences: Sequence[Sequence[int]]) -> tuple[list[int], list[int], list[int]]:
    """Insert sorted sequences, medians first: parent and depth of each node, and where each sequence ends.

    Node 0 is the root. A node's parent always comes before it.
    """
    keys, less, equal, more, parents, depths = [0], [0], [0], [0], [0], [0]
    ends, spans = [0] * len(sequences), [(0, len(sequences))]
    while spans:
        low, high = spans.pop()
        if low == high:
            continue
        middle, at = (low + high) // 2, 0
        for item in sequences[middle]:
            parent, holder, side, at = at, at, equal, equal[at]
            while at and keys[at] != item:
                holder, side = at, less if item < keys[at] else more
                at = side[at]
            if not at:
                side[holder] = at = len(keys)
                for column, value in ((keys, item), (less, 0), (equal, 0), (more, 0), (parents, parent), (depths, depths[parent] + 1)):
                    column.append(value)
        ends[middle] = at
        spans += [(low, middle), (middle + 1, high)]
    return parents, depths, ends


def _path(parents: list[int], end: int, depth: int, most: int) -> list[int]:
    """The nodes on the way to ``end`` down to depth ``most``, from the root on."""
    path = []
    while depth >= 0:
        if depth <= most:
            path.append(end)
        end, depth = parents[end], depth - 1
    return path[::-1]


def shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of one shard, with the figures that its own sequences add to them.

    ``before`` and ``after`` are the depths to which the first and last sequence
    agree with the neighbouring shards (-1 without one). Nodes above those depths
    get a key (``edge``) under which their parts are summed.
    """
    rows = shard.select(["ids", "chars", "conv", "n", "rest", "goes_on"]).to_pylist()
    rows.sort(key=lambda r: r["ids"])
    before, after = shard["before"][0].as_py(), shard["after"][0].as_py()
    parents, depths, ends = ternary_tree([r["ids"] for r in rows])
    size = len(parents)
    n, children, leaves, saved_chars, chars = (np.zeros(size, np.int64).tolist() for _ in range(5))
    conv, ended = [None] * size, [None] * size
    first, last = _path(parents, ends[0], len(rows[0]["ids"]), before), _path(parents, ends[-1], len(rows[-1]["ids"]), after)
    inner = set(parents[1:])
    for row, end in zip(rows, ends, strict=True):
        n[end], conv[end], ended[end] = row["n"], row["conv"], None if row["goes_on"] else row["conv"]
        saved_chars[end], children[end] = (row["n"] - 1) * row["rest"], int(row["goes_on"])
        leaves[end] = int(end not in inner and not (end == ends[-1] and depths[end] == after))
        at = end
        for length in reversed(row["chars"]):
            chars[at], at = length, parents[at]
    seen_before = set(first)
    for i in range(size - 1, 0, -1):
        parent, new = parents[i], i not in seen_before
        saved_chars[i] += chars[i] * (n[i] - new)
        n[parent] += n[i]
        children[parent] += new
        leaves[parent] += leaves[i]
        saved_chars[parent] += saved_chars[i]
        conv[parent] = conv[i] if conv[parent] is None else min(conv[parent], conv[i])
    edges = {}
    for path, ids in ((first, rows[0]["ids"]), (last, rows[-1]["ids"])):
        key = hashlib.blake2b(digest_size=16)
        for node, item in zip(path, [0, *ids], strict=False):
            key.update(item.to_bytes(8, "little"))
            edges[node] = key.digest()
    return pa.table({
        "conv": pa.array(conv, pa.int64()), "depth": pa.array(depths, pa.int32()),
        "parent": pa.array([None if i == 0 or p in edges else conv[p] for i, p in enumerate(parents)], pa.int64()),
        "n": n, "children": children, "leaves": leaves, "saved": saved_chars, "ended": pa.array(ended, pa.int64()),
        "edge": pa.array([edges.get(i) for i in range(size)], pa.binary()),
        "above": pa.array([edges.get(p) if i else None for i, p in enumerate(parents)], pa.binary())})


def hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each ``head``, from rows sorted by head and id, batch after batch."""
    head, state = None, None
    for batch in batches:
        heads, done = batch["head"].to_numpy(), []
        ids = batch["conv"].to_pylist()
        starts = [0, *(np.flatnonzero(heads[1:] != heads[:-1]) + 1).tolist(), len(heads)]
        for start, stop in pairwise(starts):
            if start == stop:
                continue
            if heads[start] != head or state is None:
                if state is not None:
                    done.append((head, state.hexdigest()))
                head, state = int(heads[start]), hashlib.sha256()
            else:
                state.update(b",")
            state.update(",".join(map(str, ids[start:stop])).encode())
        yield pa.RecordBatch.from_pydict({"head": pa.array([h for h, _ in done], pa.int64()), "sha": pa.array([s for _, s in done], pa.string())})
    if state is not None:
        yield pa.RecordBatch.from_pydict({"head": pa.array([head], pa.int64()), "sha": [state.hexdigest()]})


def _placed(messages: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Every turn by its place: dictionary number, length, length so far, and two hashes of all turns up to it."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    said = saved(messages.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), F.length(text).cast("long").alias("chars"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("said")), "trie-said")
    dictionary = saved(said.select("said").distinct().withColumn("id", F.monotonically_increasing_id()), "trie-dictionary")
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "said")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return saved(
        said.join(dictionary, "said").withColumn("depth", F.row_number().over(order)).select(
            "conv", "depth", "id", "chars", F.sum("chars").over(so_far).alias("upto"),
            F.bit_xor(F.xxhash64("depth", "said")).over(so_far).alias("p"),
            F.bit_xor(F.xxhash64("said", "depth")).over(so_far).alias("q"),
            F.lead("id").over(order).isNull().alias("last")), "trie-placed")


def _sharded(stems: DataFrame, shard_turns: int) -> DataFrame:
    """Sequences in range shards, with the depths to which each shard agrees with its neighbours."""
    turns = stems.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
    shards = saved(stems.repartitionByRange(-(-turns // shard_turns) or 1, "ids").withColumn("shard", F.spark_partition_id()), "trie-shards")
    order = Window.orderBy("shard")  # one row per shard
    ends = shards.groupBy("shard").agg(F.min("ids").alias("first"), F.max("ids").alias("last")).select(
        "shard", "first", "last", F.lag("last").over(order).alias("previous"), F.lead("first").over(order).alias("next"))

    def agree(a: str, b: str):
        same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
        return F.coalesce(F.array_position(same, False) - 1, F.lit(-1)).cast("int")

    edges = saved(ends.select("shard", agree("previous", "first").alias("before"), agree("last", "next").alias("after")), "trie-edges")
    return shards.join(edges, "shard")


def prefix_trie(messages: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one (depth 0) included.

    Turns are equal when role and text are; null counts as empty. They are
    ordered by ``turn_col``, null first, and turns of one number by their hash.
    ``conversations`` may name ids (whole numbers) that have no messages: they
    belong to the root alone. Messages without a conversation id are left out.
    Without any conversation there are no rows. The members that end in one node
    are hashed in order, so by one task, which streams their ids.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below or at it),
    ``saved_tokens`` (code points that need not be read again when each node of
    the subtree is read once) and ``ends_sha256`` of the members that end here.
    """
    placed = _placed(messages, conv_col, turn_col, role_col, text_col)
    members = placed.where("last").select(*PREFIX, "upto", "conv")
    if conversations is not None:
        ids = conversations.select(F.col(conv_col).cast("long").alias("conv")).where("conv is not null").distinct()
        zero = F.lit(0).cast("long")
        members = members.union(ids.join(placed.select("conv"), "conv", "left_anti").select(F.lit(0), zero, zero, zero, "conv"))
    members = saved(members, "trie-members")
    heads = saved(members.groupBy(PREFIX).agg(F.count("*").alias("n"), F.min("conv").alias("conv"), F.max("upto").alias("total")), "trie-heads")

    # Only one conversation of each group of equal ones goes on, with the group's size.
    turns = saved(placed.drop("last").join(heads.select("conv", "n", "total", F.col("depth").alias("length")), "conv"), "trie-distinct")
    shared = saved(turns.groupBy(PREFIX).count().where("count > 1").drop("count"), "trie-shared")
    trunks = saved(turns.join(shared, PREFIX, "left_semi").groupBy("conv").agg(F.max("depth").alias("trunk")), "trie-trunks")
    turns = turns.join(trunks, "conv", "left").withColumn("trunk", F.coalesce("trunk", F.lit(0)))
    stem = F.array_sort(F.collect_list(F.struct("depth", "id", "chars"))).alias("stem")
    grouped = turns.where("depth <= trunk + 1").groupBy("conv", "n", "total", "length").agg(stem, F.max("upto").alias("upto"))
    stems = grouped.select("conv", "n", F.col("stem.id").alias("ids"), F.col("stem.chars").alias("chars"),
                           (F.col("total") - F.col("upto")).alias("rest"), (F.col("length") > F.size("stem")).alias("goes_on"))
    none = F.array().cast("array<long>")
    stems = saved(stems.union(heads.where("depth = 0").select("conv", "n", none, none, F.lit(0).cast("long"), F.lit(False))), "trie-stems")
    found = saved(_sharded(stems, shard_turns).groupBy("shard").applyInArrow(lambda t: shard_nodes(t), NODE), "trie-nodes")

    sums = [F.sum(c).alias(c) for c in ("n", "children", "leaves", "saved")]
    edges = saved(found.where("edge is not null").groupBy("edge", "depth").agg(
        F.min("conv").alias("conv"), *sums, F.max("ended").alias("ended"), F.max("above").alias("above")), "trie-merged")
    merged = found.where("edge is null").drop("edge").unionByName(edges.drop("edge"), allowMissingColumns=True).join(
        edges.select(F.col("edge").alias("above"), F.col("conv").alias("upper")), "above", "left")
    columns = ["conv", "depth", "parent", "n", "children", "leaves", "saved", "ended"]
    chains = turns.where("depth > trunk + 1").select(
        "conv", "depth", "conv", "n", (F.col("depth") < F.col("length")).cast("long"), F.lit(1).cast("long"),
        (F.col("n") - 1) * (F.col("total") - F.col("upto") + F.col("chars")), F.when(F.col("depth") == F.col("length"), F.col("conv"))).toDF(*columns)
    nodes = merged.withColumn("parent", F.coalesce("parent", "upper")).select(columns).union(chains)
    together = members.join(heads.where("n > 1").select(*PREFIX, F.col("conv").alias("head")), PREFIX).select("head", "conv")
    hashes = together.repartition("head").sortWithinPartitions("head", "conv").mapInArrow(hash_members, "head long, sha string")
    alone = F.sha2(F.coalesce(F.col("ended").cast("string"), F.lit("")), 256)
    return nodes.join(saved(hashes, "trie-hashes"), F.col("ended") == F.col("head"), "left").select(
        F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("sha", alone).alias("ends_sha256"))
