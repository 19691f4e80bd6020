"""Document quality by regularised quadratic discriminant analysis.

Each text is reduced to transformed statistics (lengths, shares of character
classes, repetition). Each class gets a mean and a covariance, shrunk towards
the pooled covariance and its diagonal so that it stays invertible. The score
is the share of the good class's density, from the difference of the two
Mahalanobis log-densities, with the Cholesky factors computed once.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from indexflow.llm.tables import saved, utf8

STATISTICS = ("log_words", "log_word_length", "symbols", "upper", "digits", "beyond_ascii", "lines", "entropy",
              "distinct_words", "symbol_ends")
THRESHOLD = 0.3

_BYTES = {
    "symbols": b"".join(c.encode() for c in string.punctuation if c not in ".,'"),
    "upper": string.ascii_uppercase.encode(), "lower": string.ascii_lowercase.encode(),
    "digits": string.digits.encode(), "lines": b"\n", "blanks": b" \t\n\v\f\r",
}
_CLASSES = {name: np.isin(np.arange(256), np.frombuffer(chars, np.uint8)) for name, chars in _BYTES.items()}
_CLASSES["beyond_ascii"] = np.arange(256) >= 128


def text_statistics(text: bytes) -> list[float]:
    """The statistics of one text, each on a logarithmic scale; finite for an empty text too."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n = {name: int(counts[of].sum()) for name, of in _CLASSES.items()}
    words = text.split()
    solid = len(text) - n["blanks"]
    share = lambda part, whole: float(np.log((part + 0.5) / (whole + 1)))
    used = counts[counts > 0] / max(len(text), 1)
    ends = sum(text.count(bytes([c]) + b" ") for c in _BYTES["symbols"] if counts[c])
    return [
        float(np.log1p(len(words))), float(np.log1p(solid / max(len(words), 1))), share(n["symbols"], solid),
        share(n["upper"], n["upper"] + n["lower"]), share(n["digits"], solid), share(n["beyond_ascii"], solid),
        share(n["lines"], len(words)), float(-(used * np.log(used)).sum()), share(len(set(words)), len(words)),
        share(ends, len(words)),
    ]


@F.arrow_udf(ArrayType(DoubleType()))
def statistics(texts: pa.Array) -> pa.Array:
    """The statistics of a text column; null counts as empty."""
    return pa.array([text_statistics(t) for t in utf8(texts)], pa.list_(pa.float64()))


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, 1): mean, inverse Cholesky factor and log-density constant."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        density = [c - 0.5 * (((rows - m) @ f.T) ** 2).sum(1) for m, f, c in zip(self.means, self.factors, self.constants, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(examples: DataFrame, shrink_to_pooled: float = 0.1, shrink_to_diagonal: float = 0.05) -> Discriminant | None:
    """Fit the two classes on rows of ``stats`` and ``label`` (0 or 1; others are ignored).

    Only sums and sums of products reach the driver, so every labelled row
    counts, whatever their number. None when a class has fewer than two rows.
    """
    d = len(STATISTICS)
    x = [F.col("stats")[i] for i in range(d)]
    products = [F.sum(x[i] * x[j]) for i in range(d) for j in range(i, d)]
    rows = examples.where("label in (0, 1)").groupBy("label").agg(
        F.count("*").alias("n"), F.array(*map(F.sum, x)).alias("sums"), F.array(*products).alias("products")).collect()
    found = {r["label"]: r for r in rows}
    if len(found) < 2 or min(r["n"] for r in rows) < 2:
        return None
    n = np.array([found[c]["n"] for c in (0, 1)], float)
    means = np.array([found[c]["sums"] for c in (0, 1)]) / n[:, None]
    scatter = np.zeros((2, d, d))
    for c in (0, 1):
        scatter[c][np.triu_indices(d)] = found[c]["products"]
        scatter[c] += np.triu(scatter[c], 1).T
        scatter[c] -= n[c] * np.outer(means[c], means[c])
    pooled = scatter.sum(0) / n.sum()
    factors, constants = [], []
    for c in (0, 1):
        cov = (1 - shrink_to_pooled) * scatter[c] / n[c] + shrink_to_pooled * pooled
        cov = (1 - shrink_to_diagonal) * cov + shrink_to_diagonal * np.diag(np.diag(pooled)) + 1e-6 * np.eye(d)
        root = np.linalg.cholesky(cov)
        factors.append(np.linalg.inv(root))
        constants.append(np.log(n[c] / n.sum()) - np.log(np.diag(root)).sum())
    return Discriminant(means, np.array(factors), np.array(constants))


def quality_score(model: Discriminant | None, stats: Column) -> Column:
    """The score of a statistics column under a fitted model; 0.5 without a model."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(rows.flatten().to_numpy().reshape(len(rows), -1)))

    return score(stats)


def held_out(id_col: str | Column) -> Column:
    """True for the fifth of all ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def _labelled(measured: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    known = labels.where(~held_out(id_col)).select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).distinct()
    return measured.join(known, "id").select("stats", "label")


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "quality", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document with its quality score, learnt from the labels outside the held-out fifth.

    Every text is scored whole, null as empty. Repeated rows score alike. Rows
    without an id are scored, never learnt from. Without usable labels every
    score is 0.5. Only the id and the text are read.

    Columns: the id, ``held_out``, ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` up).
    """
    measured = saved(docs.select(F.col(id_col).alias("id"), statistics(text_col).alias("stats")), "quality-statistics")
    model = fit(_labelled(measured, labels, id_col, label_col))
    return measured.select(F.col("id").alias(id_col), held_out("id").alias("held_out"),
                           quality_score(model, F.col("stats")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality", threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, all columns unchanged, without a shuffle of texts.

    A null text is scored as an empty one, repeated rows share their fate, and
    without usable labels every document stays (if ``threshold`` is 0.5 or less).
    """
    measured = saved(docs.select(F.col(id_col).alias("id"), statistics(text_col).alias("stats")), "quality-statistics")
    model = fit(_labelled(measured, labels, id_col, label_col))
    return docs.where(quality_score(model, statistics(text_col)) >= threshold)


def document_quality(spark, sf_dir: str) -> DataFrame:
    """A quality score for every document, as the labels mark quality."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
