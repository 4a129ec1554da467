"""Ordered scans within a key that do not put a whole key into one task.

Running counts and "previous message" lookups are ordered by ``seq`` within a
key. A window partitioned by key alone sends each key to one task, so one key
holding a third of the data would be scanned by a single task. Here each key
is cut into chunks that are contiguous in ``seq``: the cut points are global
quantiles of ``seq``, so no chunk of any key holds more than about
``rows_per_chunk`` rows, however skewed the keys are. Each (key, chunk) is
scanned by a window on its own; a small summary table (one row per key and
chunk) then carries running totals and last values across chunks, and is
joined back on (key, chunk), so the large side is never shuffled again.

When the whole input is below ``rows_per_chunk`` rows there is a single chunk
and the summary step is skipped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_CHUNK = 2_000_000
CHUNK = "_chunk"


@dataclass(frozen=True)
class Chunker:
    """Cut points of ``seq`` (as a monotone double) shared by every frame of one scan."""

    splits: tuple[float, ...]

    @property
    def n_chunks(self) -> int:
        return max(1, len(self.splits) - 1)

    def assign(self, df: DataFrame, order_number: Column) -> DataFrame:
        """Add the chunk number of each row, from a numeric, order-preserving
        projection of its ``seq`` (equal ``seq`` always share a chunk)."""
        if self.n_chunks == 1:
            return df.withColumn(CHUNK, F.lit(0))
        from pyspark.ml.feature import Bucketizer

        tmp = df.withColumn("_order_number", order_number.cast("double"))
        out = Bucketizer(splits=list(self.splits), inputCol="_order_number", outputCol="_chunk_d").transform(tmp)
        return out.withColumn(CHUNK, F.col("_chunk_d").cast("int")).drop("_order_number", "_chunk_d")


def plan_chunks(df: DataFrame, order_number: Column, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> Chunker:
    """Choose cut points so that every chunk holds about ``rows_per_chunk`` rows.

    Runs one count and, when more than one chunk is needed, one approximate
    quantile pass over the order column only; only the cut points (one per
    chunk) reach the driver.
    """
    ordered = df.select(order_number.cast("double").alias("_o"))
    n = ordered.count()
    n_chunks = max(1, math.ceil(n / rows_per_chunk))
    if n_chunks == 1:
        return Chunker(splits=(float("-inf"), float("inf")))
    probs = [i / n_chunks for i in range(1, n_chunks)]
    cuts = ordered.approxQuantile("_o", probs, 1.0 / (4 * n_chunks))
    inner = sorted(set(c for c in cuts if c is not None and math.isfinite(c)))
    return Chunker(splits=tuple([float("-inf")] + inner + [float("inf")]))


def keyed_scan(
    df: DataFrame,
    key: str,
    order: list[str],
    n_chunks: int,
    sums: tuple[str, ...] = (),
    lasts: tuple[str, ...] = (),
    extra=None,
    maxes: tuple[str, ...] = (),
) -> DataFrame:
    """Running sums and previous values within each key, in ``order``.

    ``df`` must carry the chunk column (see :class:`Chunker`). For each column
    ``c`` in ``sums`` adds ``cum_c`` (sum over the key's rows up to and
    including this one) and ``tot_c`` (sum over all of the key's rows). For
    each ``c`` in ``lasts`` adds ``prev_c``, the last non-null value of ``c`` on
    the key's earlier rows, and for each ``c`` in ``maxes`` adds ``prior_max_c``,
    the largest value of ``c`` on the key's earlier rows. ``extra`` maps a column name to a function of the
    chunk-local window, for lookups that never cross a chunk boundary.
    """
    w = Window.partitionBy(key, CHUNK).orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    # The window clusters rows by (key, chunk): one exchange, which Spark skips
    # when the input is already clustered that way (as in a second scan).
    out = df
    for c in sums:
        out = out.withColumn(f"_loc_cum_{c}", F.sum(c).over(run)).withColumn(f"_loc_tot_{c}", F.sum(c).over(every))
    for c in lasts:
        out = out.withColumn(f"_loc_prev_{c}", F.last(c, ignorenulls=True).over(before))
    for c in maxes:
        out = out.withColumn(f"_loc_pmax_{c}", F.max(c).over(before))
    for name, fn in (extra or {}).items():
        out = out.withColumn(name, fn(w))
    if n_chunks == 1:
        for c in sums:
            out = out.withColumnRenamed(f"_loc_cum_{c}", f"cum_{c}").withColumnRenamed(f"_loc_tot_{c}", f"tot_{c}")
        for c in lasts:
            out = out.withColumnRenamed(f"_loc_prev_{c}", f"prev_{c}")
        for c in maxes:
            out = out.withColumnRenamed(f"_loc_pmax_{c}", f"prior_max_{c}")
        return out
    order_struct = F.struct(*[F.col(o) for o in order])
    summary = out.groupBy(key, CHUNK).agg(
        *[F.first(f"_loc_tot_{c}").alias(f"_t_{c}") for c in sums],
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_struct)).alias(f"_l_{c}") for c in lasts],
        *[F.max(c).alias(f"_m_{c}") for c in maxes],
    )
    wk = Window.partitionBy(key).orderBy(CHUNK)
    earlier = wk.rowsBetween(Window.unboundedPreceding, -1)
    whole = wk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summary = summary.select(
        key,
        CHUNK,
        *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_off_{c}") for c in sums],
        *[F.sum(f"_t_{c}").over(whole).alias(f"tot_{c}") for c in sums],
        *[F.last(f"_l_{c}", ignorenulls=True).over(earlier).alias(f"_pl_{c}") for c in lasts],
        *[F.max(f"_m_{c}").over(earlier).alias(f"_pm_{c}") for c in maxes],
    )
    out = out.join(summary, [key, CHUNK])
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.col(f"_loc_cum_{c}") + F.col(f"_off_{c}"))
    for c in lasts:
        out = out.withColumn(f"prev_{c}", F.coalesce(F.col(f"_loc_prev_{c}"), F.col(f"_pl_{c}")))
    drop = [f"_loc_cum_{c}" for c in sums] + [f"_loc_tot_{c}" for c in sums] + [f"_off_{c}" for c in sums]
    for c in maxes:
        out = out.withColumn(f"prior_max_{c}", F.greatest(F.col(f"_loc_pmax_{c}"), F.col(f"_pm_{c}")))
    drop += [f"_loc_prev_{c}" for c in lasts] + [f"_pl_{c}" for c in lasts]
    drop += [f"_loc_pmax_{c}" for c in maxes] + [f"_pm_{c}" for c in maxes]
    return out.drop(*drop)
