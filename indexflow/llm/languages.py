"""Language identification by averaged subword embeddings under a linear softmax.

The letters of a text are cut into subwords of two to four bytes, which are
hashed into buckets. Each bucket has an embedding; a text is the average of its
subwords' embeddings, and a linear softmax turns that into the probability of each
language. Both layers are trained together by stochastic gradient descent on a
bounded sample. Part of the sample is set aside to calibrate the probabilities
and the score below which a prediction should be rejected.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE = 4_000  # documents that the model learns from, about
MOST_LANGUAGES = 500  # rarer ones are not learnt
BUCKETS, DIMENSIONS = 1 << 13, 16
EPOCHS, TOGETHER = 12, 32
# The softmax learns at the first rate, the embeddings, of which a text averages hundreds, at the second.
RATES = (2.0, 180.0)
REJECTED = 0.01  # share of right predictions that the rejection score gives up
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
_BLANK = 32
# Every ASCII byte that is no letter becomes a blank; bytes of longer characters stay.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else _BLANK for b in range(256)], np.uint32)


def subwords(text: str) -> np.ndarray:
    """How often each bucket's subwords occur in a text. A word's ends count as letters of it."""
    b = _LETTERS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    solid = b != _BLANK
    total = np.zeros(BUCKETS, np.int64)
    value = b[:-1] * np.uint32(257) + b[1:]
    for size in (2, 3, 4):
        # A blank may begin or end a subword, but not stand inside it.
        if size == 2:
            whole = solid[:-1] | solid[1:]
        else:
            value = value[:-1] * np.uint32(257) + b[size - 1 :]
            whole = solid[1:-1] if size == 3 else whole[:-1] & solid[2:-1]
        total += np.bincount((value[whole] * np.uint32(2_654_435_761)) >> np.uint32(19), minlength=BUCKETS)
    return total


class Languages(NamedTuple):
    """The languages, the score that each bucket gives to each of them, and the calibration."""

    names: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float
    threshold: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability; unknown without letters or languages."""
        if not text or not self.names or not _LETTER.search(text):
            return UNKNOWN, 0.0
        counts = subwords(text)
        p = _softmax((counts @ self.scores / max(1, counts.sum()) + self.bias)[None] * self.sharpness)[0]
        return self.names[int(p.argmax())], float(p.max())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(texts: np.ndarray, labels: np.ndarray, n_labels: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and softmax on rows of subword shares: each bucket's score per language, and the bias."""
    rng = np.random.default_rng(seed)
    embedding = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, n_labels), np.float32), np.zeros(n_labels, np.float32)
    wanted = np.eye(n_labels, dtype=np.float32)[labels]
    steps = EPOCHS * -(-len(texts) // TOGETHER)
    done = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(texts), TOGETHER):
            rows = order[at : at + TOGETHER]
            x = texts[rows]
            hidden = x @ embedding
            error = (_softmax(hidden @ weights + bias) - wanted[rows]) / len(rows)
            rate, faster = (np.float32(r * (1 - done / steps)) for r in RATES)
            back = error @ weights.T
            weights -= rate * hidden.T @ error
            bias -= rate * error.sum(0)
            used = np.flatnonzero(x.any(0))
            embedding[used] -= faster * x[:, used].T @ back
            done += 1
    return (embedding @ weights).astype(np.float64), bias.astype(np.float64)


def fit(texts: list[str], langs: list[str]) -> Languages:
    """A model of the languages of some texts; every fifth text only serves the calibration."""
    names = sorted(set(langs))
    if not names:
        return Languages([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 0.0)
    x = np.stack([subwords(t) for t in texts]).astype(np.float32)
    x /= np.maximum(1, x.sum(1, keepdims=True))
    y = np.searchsorted(names, langs)
    aside = np.arange(len(y)) % 5 == 4
    scores, bias = train(x[~aside], y[~aside], len(names))
    if not aside.any():
        return Languages(names, scores, bias, 1.0, 0.0)
    raw, right = x[aside] @ scores + bias, y[aside]
    sure_of = 1 - 1 / (len(right) + 2)  # certainty that so many examples can support

    def loss(sharpness: float) -> float:
        p = np.clip(_softmax(raw * sharpness)[np.arange(len(right)), right], 1e-12, 1 - 1e-12)
        return -float((sure_of * np.log(p) + (1 - sure_of) * np.log(1 - p)).mean())

    sharpness = float(min(2.0 ** np.arange(-4, 5, 0.5), key=loss))
    p = _softmax(raw * sharpness)
    sure = p.max(1)[p.argmax(1) == right]
    return Languages(names, scores, bias, sharpness, float(np.quantile(sure, REJECTED)) if len(sure) else 0.0)


def held_out(id_col: str | Column) -> Column:
    """True for the third of all ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> Languages:
    """Learn from about ``sample`` documents outside the held-out third, as many of each language as possible.

    Documents are chosen by a hash of their id, so the same documents give the
    same model. Only they are collected, and their texts whole.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("id").isNotNull() & ~held_out("id"))
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()
    if not counts:
        return fit([], [])
    share = F.create_map(*(F.lit(v) for r in counts for v in (r["lang"], sample / len(counts) / r["count"])))
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    rows = known.where(chance < F.get(F.array(share), F.lit(0))[F.col("lang")]).orderBy(F.xxhash64("id"), "id", "text").limit(2 * sample)
    picked = rows.select("text", "lang").toArrow()
    return fit(picked["text"].to_pylist(), picked["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: Languages, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the language of its whole text.

    A text that is null or has no letter is ``und``, with score 0. ``accepted``
    says whether the score reaches the model's rejection score.

    Columns: the id, ``held_out``, ``lang_pred``, ``score``, ``accepted``.
    """

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                          names=["lang", "score"])

    found = docs.select(F.col(id_col).alias("id"), predict(F.col(text_col)).alias("p"))
    return found.select(F.col("id").alias(id_col), held_out("id").alias("held_out"), F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"),
                        ((F.col("p.lang") != UNKNOWN) & (F.col("p.score") >= model.threshold)).alias("accepted"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identify_languages(docs, learn_languages(docs))
