"""Quality classifier: kernel ridge regression on document statistics.

Each text is reduced to a dozen statistics (length, word shape, shares of
symbols, capitals and digits, repetition). Random Fourier features approximate
a Gaussian kernel over them; every partition sums its part of the normal
equations, the driver solves the small system, and isotonic regression turns
the raw scores into probabilities.

Defined results: null and empty texts are scored like any other (all counts
are zero). Without labelled rows, or with rows of one label only, every text
gets the mean label, or 0.5 where there is none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partgather.session import checkpoint_root, ship_to_workers

BYTE_CLASSES = {
    "upper": range(65, 91),
    "digit": range(48, 58),
    "stop": b".!?",
    "symbol": [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"!?-()"],
    "line": b"\n",
    "wide": range(128, 256),
}
#: Texts scoring at least this much count as good.
ACCEPTED = 0.3
#: At most so many partial sums reach the driver.
MAX_SUMS = 16
CLASS_MASKS = np.array([[b in members for members in BYTE_CLASSES.values()] for b in range(256)], dtype=np.float64)


@dataclass(frozen=True)
class QualityModel:
    """Feature scaling, random projection, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def fourier(self, statistics: np.ndarray) -> np.ndarray:
        z = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(z), 1))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.fourier(statistics) @ self.weights, self.raw, self.calibrated), 0, 1)


def text_statistics(texts: pd.Series) -> np.ndarray:
    """One row of statistics per text, over the whole text."""
    rows = []
    for text in texts:
        text = text or ""
        words = text.split()
        n_bytes = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
        n_chars, n_words = max(len(text), 1), max(len(words), 1)
        rows.append(
            [
                np.log1p(len(text)),
                np.log1p(len(words)),
                (len(text) - len(words)) / n_words,
                np.log1p(max(map(len, words), default=0)),
                len(set(words)) / n_words**0.9,
                sum(map(eq, words, words[1:])) / n_words,
                *(n_bytes @ CLASS_MASKS / n_chars),
            ]
        )
    return np.array(rows, dtype=np.float64).reshape(len(rows), 6 + len(BYTE_CLASSES))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 20_000,
    n_waves: int = 256,
    kernel_width: float = 3.0,
    ridge: float = 1e-5,
    seed: int = 7,
) -> QualityModel:
    """Fit on the labelled documents, or on about ``max_rows`` of them chosen by a hash of
    their id when there are more; that bound also makes the label side safe to broadcast."""
    spark = docs.sparkSession
    ship_to_workers(spark)
    checkpoint_root(spark)
    labelled = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    share = min(1.0, max_rows / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * share))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"label": b["label"], "statistics": list(text_statistics(b["text"]))})

    rows = texts.join(F.broadcast(chosen), "id").select("label", "text")
    rows = rows.mapInPandas(measured, "label double, statistics array<double>").repartition(MAX_SUMS).checkpoint()

    moments = partition_sums(rows, lambda x, y: np.concatenate([[len(y), y.sum()], x.sum(axis=0), (x**2).sum(axis=0)]))
    width = 6 + len(BYTE_CLASSES)
    n, positive = (moments[0], moments[1]) if len(moments) else (0, 0)
    model = constant_model(width, positive / n if n else 0.5)
    if not 0 < positive < n:
        return model
    mean = moments[2 : 2 + width] / n
    scale = np.sqrt(np.maximum(moments[2 + width :] / n - mean**2, 0)) + 1e-6
    rng = np.random.default_rng(seed)
    model = replace(
        model, mean=mean, scale=scale, frequencies=rng.normal(size=(width, n_waves)) / kernel_width, phases=rng.uniform(0, 2 * np.pi, n_waves)
    )

    def normal_equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.fourier(x)
        return np.concatenate([(z.T @ z).ravel(), z.T @ y])

    sums = partition_sums(rows, normal_equations)
    d = n_waves + 1
    model = replace(model, weights=np.linalg.solve(sums[: d * d].reshape(d, d) + ridge * n * np.eye(d), sums[d * d :]))

    def raw_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"label": b["label"], "features": model.fourier(np.vstack(b["statistics"])) @ model.weights})

    curve = IsotonicRegression().fit(rows.mapInPandas(raw_scores, "label double, features double"))
    return replace(model, raw=curve.boundaries.toArray(), calibrated=curve.predictions.toArray())


def partition_sums(rows: DataFrame, sums: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``sums(statistics, labels)`` added up within each partition, then over the few partitions."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for b in batches:
            if len(b):
                part = sums(np.vstack(b["statistics"]), b["label"].to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"total": [total]})

    parts = [np.array(r["total"]) for r in rows.mapInPandas(summed, "total array<double>").collect()]
    return np.sum(parts, axis=0) if parts else np.zeros(0)


def constant_model(width: int, score: float) -> QualityModel:
    """A model that gives every text the same score."""
    return QualityModel(
        np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros(2), np.zeros(1), np.array([float(score)])
    )


def quality_score(model: QualityModel, text: Column) -> Column:
    """Calibrated probability (0 to 1) that a text is of good quality."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(text_statistics(texts)))

    return scored(text)
