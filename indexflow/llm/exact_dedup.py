"""Exact deduplication by composable polynomial fingerprints.

A text is read as a polynomial over its normalised UTF-8 bytes. Each chunk is
hashed on its own; multiplying a chunk's hash by the power of the base at its
offset shifts it into place, so the hash of the text is the sum of its chunks'
and a huge text never needs one long pass. Texts with equal fingerprints and
lengths are then compared chunk by chunk, and those that differ after all are
told apart, so the result does not rest on the hash.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexflow.llm.tables import BLANKS, packed, saved, utf8

CHUNK_BYTES = 1 << 16
# A prime modulus below 2^31 and a base for each half of the fingerprint.
FIELDS = ((2_147_483_647, 1_048_583), (2_147_483_629, 16_777_259))
CLASS = ["n_bytes", "print"]


def normalised(text: bytes) -> bytes:
    """The text with every run of white space replaced by one blank."""
    body = b" ".join(text.split())
    if not body:
        return b" " if text else b""
    return b" " * text[:1].isspace() + body + b" " * text[-1:].isspace()


@lru_cache(maxsize=8)
def _powers(modulus: int, base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    for i in range(1, n):
        out[i] = int(out[i - 1]) * base % modulus
    return out


def polynomial_hash(text: bytes, modulus: int, base: int, chunk_bytes: int = CHUNK_BYTES) -> int:
    """Sum of byte x base^position, from chunk hashes shifted by their offsets."""
    powers, total = _powers(modulus, base, chunk_bytes), 0
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(data), chunk_bytes):
        chunk = data[start : start + chunk_bytes].astype(np.uint64)
        total += int(np.dot(chunk, powers[: len(chunk)])) % modulus * pow(base, start, modulus)
    return total % modulus


def fingerprints(text: Column, fields: tuple = FIELDS) -> Column:
    """Length, fingerprint and SHA-256 of a text column after normalisation."""

    @F.arrow_udf("n_bytes long, print long, sha string")
    def measure(texts: pa.Array) -> pa.Array:
        clean = [normalised(t) for t in utf8(texts)]
        prints = []
        for t in clean:
            value = 0
            for modulus, base in fields:
                value = value << 31 | polynomial_hash(t, modulus, base)
            prints.append(value)
        return pa.StructArray.from_arrays(
            [pa.array([len(t) for t in clean], pa.int64()), pa.array(prints, pa.int64()),
             pa.array([hashlib.sha256(t).hexdigest() for t in clean], pa.string())],
            names=["n_bytes", "print", "sha"])

    # Otherwise a join on the fingerprint filters on it first, and that measures every text a second time.
    return measure.asNondeterministic()(text)


def _collisions(pieces: DataFrame) -> DataFrame | None:
    """Texts that differ from the first text of their class: (class, sha, variant), or None.

    ``pieces`` has the chunks of all texts whose class has several. Each pass
    compares every text with its class's first one; the texts that differ form
    new classes for the next pass.
    """
    out, variant = None, 0
    while True:
        first = F.min(F.struct(F.col("id").isNull(), "id", "sha")).alias("first")
        heads = saved(pieces.groupBy(CLASS).agg(first).select(*CLASS, F.col("first.sha").alias("sha")), "dedup-heads")
        head = saved(
            pieces.join(heads, [*CLASS, "sha"], "left_semi").groupBy(*CLASS, "no").agg(F.first("chunk").alias("expected")),
            "dedup-first-texts")
        differing = saved(
            pieces.join(head, [*CLASS, "no"]).where("chunk != expected").select(*CLASS, "sha").distinct(),
            "dedup-collisions")
        if differing.isEmpty():
            return out
        variant += 1
        found = differing.withColumn("variant", F.lit(variant))
        out = found if out is None else out.union(found).groupBy(*CLASS, "sha").agg(F.max("variant").alias("variant"))
        pieces = saved(pieces.join(differing, [*CLASS, "sha"], "left_semi"), "dedup-again")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fields: tuple = FIELDS) -> DataFrame:
    """One row per document: the document kept of its group of equal texts, and the group's size.

    Texts are equal when they agree after each run of white space is replaced
    by one blank; null counts as empty, and empty texts are equal. The smallest
    id of a group is kept. Repeated rows count one by one and share their id's
    fate; a null id is kept only where no copy has an id. No other column is
    read. ``fields`` are the hash moduli and bases.

    Columns: the id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = source.withColumn("m", fingerprints(F.col("text"), fields)).select("id", "text", "m.*")
    prints = saved(marked.drop("text"), "dedup-prints")
    repeated = saved(prints.groupBy(CLASS).count().where("count > 1").drop("count"), "dedup-repeated")
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " ").cast("binary")
    starts = F.sequence(F.lit(0), F.floor((F.greatest("n_bytes", F.lit(1)) - 1) / CHUNK_BYTES).cast("int"))
    chunks = F.transform(starts, lambda i: F.substring(F.col("plain"), i * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))
    pieces = saved(
        marked.join(repeated, CLASS).withColumn("plain", plain)
        .select("id", *CLASS, "sha", F.posexplode(chunks).alias("no", "chunk")), "dedup-chunks")
    collisions = _collisions(pieces)
    if collisions is None:
        prints = prints.withColumn("variant", F.lit(0))
    else:
        prints = saved(prints.join(collisions, [*CLASS, "sha"], "left").fillna(0, ["variant"]), "dedup-variants")
    key = [*CLASS, "variant"]
    groups = saved(prints.groupBy(key).agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")), "dedup-groups")
    return prints.join(groups, key).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies: one row of each group, all columns unchanged, whatever their names.

    Of equal texts the row with the smallest id stays. Where ids are null or repeat, the
    text decides too: each text keeps one row. Null texts count as empty.
    """
    docs = packed(docs)
    id_of, text_of = F.col("row")[id_col], F.col("row")[text_col]
    found = saved(exact_duplicates(docs.select(id_of.alias("id"), text_of.alias("text")), "id", "text").select(F.col("id").alias("_id"), "kept", F.col("text_sha256").alias("_sha")), "dedup-found")
    times = saved(found.groupBy("_id").agg(F.count("*").alias("n"), F.bool_or("kept").alias("kept")), "dedup-ids")
    alone = F.col("_id").isNotNull() & (F.col("n") == 1)
    same = id_of.eqNullSafe(F.col("_id"))
    # The ids grow with the documents, so they are merged, not broadcast, at every size.
    rows = docs.join(times.where(alone & F.col("kept")).hint("merge"), same, "left_semi")
    if times.where(~alone).isEmpty():
        return rows.select("row.*")
    # Where an id is null or repeats, the text decides which of its rows stay.
    unclear = found.where("kept").join(times.where(~alone).select(F.col("_id").alias("_of")), F.col("_id").eqNullSafe(F.col("_of")))
    text = F.sha2(F.regexp_replace(F.coalesce(text_of, F.lit("")), BLANKS, " "), 256)
    again = docs.withColumn("_text", text).join(unclear, same & (F.col("_text") == F.col("_sha")), "left_semi")
    return rows.union(again.dropDuplicates(["_text"]).drop("_text")).select("row.*")


def document_copies(spark, sf_dir: str) -> DataFrame:
    """Exact copies among all documents: which document stays, for each."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
