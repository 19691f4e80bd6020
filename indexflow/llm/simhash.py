"""Near-duplicate documents by SimHash, found through Golay-code fuzzy hashing.

Fingerprints within two bits of each other must meet under a common key. A
64-bit fingerprint is cut into three segments, of which at least one is then
free of errors. The segment beside it is within two bits, and the binary Golay
code gives such neighbours a common codeword: every 23-bit word is at most three
bits from exactly one codeword, and two words within two bits share the midpoint
between them. Decoding a word and its 23 neighbours yields one or six codeword
indices, so a fingerprint has 18 keys at most, each an exact segment with a
codeword index. Pairs under a key are verified by their bit distance.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from indexflow.llm.components import connected_components
from indexflow.llm.tables import packed, saved, utf8

GOLAY_BITS, GOLAY_CHECKS = 23, 11
GOLAY_POLYNOMIAL = 0b110001110101
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
BUCKET_PAIRS = 64  # above this many fingerprints, a key's members are linked through midpoints, not pairs
SEED = 42


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The bits set in over half of the hashes of a text's word shingles; zero for no words."""
    words = text.lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    counts, n = np.zeros(64, np.int64), len(words) - k + 1
    for start in range(0, n, 1 << 16):
        part = words[start : start + (1 << 16) + k - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(k)), strict=False))
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def simhashes(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit number."""

    @F.arrow_udf("long")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t, shingle_words) for t in utf8(texts)], np.uint64).view(np.int64))

    return measure(text)


def _checks(word: int) -> int:
    """The remainder of a 23-bit word divided by the code's polynomial."""
    for bit in range(GOLAY_BITS - 1, GOLAY_CHECKS - 1, -1):
        if word >> bit & 1:
            word ^= GOLAY_POLYNOMIAL << bit - GOLAY_CHECKS
    return word


@lru_cache(maxsize=1)
def _errors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low 12 and high 11 bits, and the error pattern behind each remainder."""
    low = np.array([_checks(x) for x in range(1 << 12)])
    high = np.array([_checks(x << 12) for x in range(1 << 11)])
    errors = np.zeros(1 << GOLAY_CHECKS, np.int64)
    for weight in range(1, 4):
        for bits in combinations(range(GOLAY_BITS), weight):
            errors[_checks(sum(1 << b for b in bits))] = sum(1 << b for b in bits)
    return low, high, errors


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """The index of the nearest codeword for each word and its 23 neighbours: 24 columns."""
    low, high, errors = _errors()
    near = words[:, None] ^ np.array([0, *(1 << b for b in range(GOLAY_BITS))])
    return (near ^ errors[low[near & 0xFFF] ^ high[near >> 12]]) >> GOLAY_CHECKS


@F.arrow_udf(ArrayType(LongType()))
def fuzzy_keys(prints: pa.Array) -> pa.Array:
    """The keys under which a fingerprint meets every other one within two bits."""
    values = prints.to_numpy(zero_copy_only=False).view(np.uint64)
    parts = [(values >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    keys = [(i << 34 | part << 12)[:, None] | codeword_indices(parts[(i + 1) % 3]) for i, part in enumerate(parts)]
    keys = np.sort(np.concatenate(keys, axis=1), axis=1)
    new = np.concatenate([np.ones((len(keys), 1), bool), keys[:, 1:] != keys[:, :-1]], axis=1)
    offsets = np.concatenate([[0], np.cumsum(new.sum(1))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[new]))


def close_fingerprints(prints: DataFrame, max_bits: int = 2, bucket_pairs: int = BUCKET_PAIRS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct ``print`` values, each with a ``node``. A key with
    few fingerprints is joined with itself and every pair verified. Under a key
    with more, pairs would grow with the square, so there each fingerprint lists
    the values one bit away: two fingerprints within two bits share such a
    midpoint, and a midpoint has at most 65 of them. For one bit, the values
    themselves are looked up.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    keyed = saved(prints.select("print", "node", F.explode(fuzzy_keys("print")).alias("key")), "simhash-keys")
    sizes = saved(keyed.groupBy("key").count().where("count > 1"), "simhash-key-sizes")
    met = saved(keyed.join(sizes, "key"), "simhash-met")
    few = met.where(F.col("count") <= bucket_pairs)
    other = few.select("key", F.col("print").alias("other"), F.col("node").alias("b"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("other")))
    pairs = few.join(other, (few["key"] == other["key"]) & (F.col("print") < F.col("other")) & (near <= max_bits))
    links = pairs.select(F.col("node").alias("a"), "b")
    if max_bits:
        many = met.where(F.col("count") > bucket_pairs).select("print", "node").distinct()
        flips = F.array(*map(F.lit, [0, *(1 << b for b in range(63)), -(1 << 63)]))
        around = many.select("node", F.explode(F.transform(flips, lambda f: F.col("print").bitwiseXOR(f))).alias("middle"))
        if max_bits == 1:
            stars = around.join(many.select(F.col("print").alias("middle"), F.col("node").alias("b")), "middle").select(F.col("node").alias("a"), "b")
        else:
            stars = around.groupBy("middle").agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1)
            stars = stars.select(F.explode("nodes").alias("a"), F.array_min("nodes").alias("b"))
        links = links.union(stars)
    return links.where("a != b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """One row per document with its SimHash and the smallest id reachable over close fingerprints.

    Letters A-Z are lower-cased and words split at ASCII white space; a text
    with fewer words than a shingle is hashed whole. Texts that are null, empty
    or blank have fingerprint zero and link like any other. Equal fingerprints
    always link. Documents whose fingerprint only rows without an id have get a
    null component. No other column is read.

    Columns: the id, ``fingerprint`` (16 hexadecimal digits), ``component_id``.
    """
    hashed = saved(docs.select(F.col(id_col).alias("id"), simhashes(F.col(text_col), shingle_words).alias("print")),
                   "simhash-prints")
    classes = saved(hashed.groupBy("print").agg(F.min("id").alias("node")), "simhash-classes")
    components = connected_components(close_fingerprints(classes.where("node is not null"), max_bits))
    found = saved(
        classes.join(components, "node", "left").select("print", F.coalesce("component", "node").alias("component_id")),
        "simhash-components")
    return hashed.join(found, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """The documents with one row of each group of near duplicates, that of the smallest id, all columns unchanged.

    Rows without an id are grouped by their text like all others; one of them
    stays only where nothing in its group has an id.
    """
    docs = packed(docs)
    id_of, text_of = F.col("row")[id_col], F.col("row")[text_col]
    prints = saved(docs.select(id_of.alias("_id"), simhashes(text_of, shingle_words).alias("print")), "simhash-prints")
    classes = saved(prints.groupBy("print").agg(F.min("_id").alias("_id")), "simhash-classes")
    components = connected_components(close_fingerprints(classes.select("print", F.col("print").alias("node")), max_bits))
    first = F.min(F.struct(F.col("_id").isNull(), "_id", "print")).alias("first")
    kept = saved(
        classes.join(components, F.col("print") == F.col("node"), "left").groupBy(F.coalesce("component", "print")).agg(first)
        .select("first._id", F.col("first.print").alias("_kept")), "simhash-kept")
    unclear = saved(prints.groupBy("_id").count().where("_id is null or count > 1").select("_id"), "simhash-unclear-ids")
    same = id_of.eqNullSafe(F.col("_id"))
    # The ids grow with the documents, so they are merged, not broadcast, at every size.
    if unclear.isEmpty():
        return docs.join(kept.hint("merge"), same, "left_semi").select("row.*")
    clear = kept.join(unclear.withColumnRenamed("_id", "_of"), F.col("_id").eqNullSafe(F.col("_of")), "left_anti")
    rows = docs.join(clear.hint("merge"), same, "left_semi")
    # Where an id is null or repeats, the fingerprint decides which of its rows stay.
    again = docs.join(unclear, same, "left_semi").withColumn("_print", simhashes(text_of, shingle_words))
    again = again.join(kept.hint("merge"), same & F.col("_print").eqNullSafe(F.col("_kept")), "left_semi")
    return rows.union(again.dropDuplicates(["_print"]).drop("_print")).select("row.*")


def document_near_duplicates(spark, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, by SimHash of three-word shingles within two bits."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
