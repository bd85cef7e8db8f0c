"""Text quality by regularised quadratic discriminant analysis of document statistics.

Each text becomes a few statistics (how much of it is upper case, symbols,
repeated words, ...), transformed to be roughly normal.  Each class gets a
mean and a covariance, shrunk towards the pooled one and its diagonal, and
keeps the inverse of its Cholesky factor.  The score is the probability of
good quality: the logistic function of the difference of the two classes' log
densities, that is of half their squared Mahalanobis distances and log
determinants, plus the log ratio of their shares.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from roadtally.llm.common import read_table, stored

# Weight of the pooled covariance in each class's, and of the diagonal in the outcome.
POOLED_WEIGHT = 0.1
DIAGONAL_WEIGHT = 0.05
# Least standard deviation of a statistic.
LEAST_DEVIATION = 0.01
# Documents that score less are rejected.
THRESHOLD = 0.3

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_BLANK = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_COMMON_SIGN = np.isin(_BYTES, [ord(c) for c in ".,'-"])
_SIGN = (_BYTES < 128) & ~_LETTER & ~_DIGIT & ~_BLANK & ~_COMMON_SIGN
_GROUPS = np.stack([_UPPER, _DIGIT, _SIGN, _COMMON_SIGN, _BLANK], axis=1).astype(float)

N_STATISTICS = 10


def text_statistics(text: str | None) -> np.ndarray:
    """The transformed statistics of a whole text; a null text is an empty one."""
    data = (text or "").encode()
    words = data.split()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = (counts @ _GROUPS) / max(len(data), 1)
    distinct = len(set(words))
    repeats = sum(map(eq, words, words[1:])) / max(len(words), 1)
    word_bytes = (len(data) - counts[_BLANK].sum()) / max(len(words), 1)
    return np.array([
        *np.sqrt(shares),
        np.sqrt(repeats),
        np.log1p(distinct) / np.log1p(len(words)) if words else 1.0,
        np.log1p(word_bytes),
        np.log1p(len(words)) / 10,
        np.sqrt(counts[10] / max(len(words), 1)),
    ])


@F.pandas_udf(ArrayType(DoubleType()))
def statistics(texts: pd.Series) -> pd.Series:
    return texts.map(text_statistics)


@dataclass(frozen=True)
class QualityModel:
    """Class means, inverse Cholesky factors and log densities' constants; index 0 is bad, 1 good."""

    means: np.ndarray
    inverse_factors: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of statistics."""
        distances = [((x - m) @ w.T) ** 2 for m, w in zip(self.means, self.inverse_factors)]
        bad, good = (c - d.sum(axis=1) / 2 for c, d in zip(self.constants, distances))
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def fit(labelled: DataFrame) -> QualityModel:
    """Model from all rows of ``labelled`` (statistics, quality 0 or 1; other labels are left out).

    Each task sums its rows' moments, so only two rows reach the driver.  A
    class without rows counts as one row with the other's mean and spread;
    without any rows every score is one half.
    """
    x = [F.col("statistics")[i] for i in range(N_STATISTICS)]
    moments = labelled.where(F.col("quality").isin(0, 1)).groupBy("quality").agg(
        F.count(F.lit(1)), *[F.sum(a) for a in x], *[F.sum(a * b) for a in x for b in x]
    )
    n, sums, squares = np.zeros(2), np.zeros((2, N_STATISTICS)), np.zeros((2, N_STATISTICS, N_STATISTICS))
    for quality, count, *values in moments.collect():
        n[quality], sums[quality] = count, values[:N_STATISTICS]
        squares[quality] = np.reshape(values[N_STATISTICS:], (N_STATISTICS, N_STATISTICS))
    for k in (0, 1):
        if not n[k]:
            other = max(n[1 - k], 1)
            n[k], sums[k], squares[k] = 1, sums[1 - k] / other, squares[1 - k] / other
    means = sums / n[:, None]
    covariances = squares / n[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.tensordot(n / n.sum(), covariances, 1)
    factors, constants = [], []
    for k in (0, 1):
        mixed = (1 - POOLED_WEIGHT) * covariances[k] + POOLED_WEIGHT * pooled
        mixed = (1 - DIAGONAL_WEIGHT) * mixed + DIAGONAL_WEIGHT * np.diag(np.diag(mixed))
        factor = np.linalg.cholesky(mixed + LEAST_DEVIATION**2 * np.eye(N_STATISTICS))
        factors.append(np.linalg.inv(factor))
        constants.append(np.log(n[k] / n.sum()) - np.log(np.diag(factor)).sum())
    return QualityModel(means, np.array(factors), np.array(constants))


def quality_score(model: QualityModel, values: Column) -> Column:
    """Score (0 to 1, higher is better) of a column of statistics."""

    @F.pandas_udf(DoubleType())
    def score(batch: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(batch)) if len(batch) else [], dtype="float64")

    return score(values)


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learned_model(measured: DataFrame, labels: DataFrame) -> QualityModel:
    """Model from the labels of ``measured`` documents (doc_id, statistics) that are not held out."""
    known = labels.select("doc_id", "quality").where(~is_held_out(F.col("doc_id")))
    return fit(measured.join(known, "doc_id"))


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    measured = stored(documents.select("doc_id", statistics("text").alias("statistics")), "quality")
    score = quality_score(learned_model(measured, read_table(spark, data_dir, "labels")), F.col("statistics"))
    return measured.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` (doc_id, text, ...) that score at least ``THRESHOLD``."""
    measured = stored(documents.select("doc_id", statistics("text").alias("statistics")), "quality")
    return documents.where(quality_score(learned_model(measured, labels), statistics("text")) >= THRESHOLD)
