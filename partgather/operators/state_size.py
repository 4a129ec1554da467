"""Size of the gatherer's state over time, with and without retention."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partgather.functions.keys import hour_start
from partgather.operators.retention import THREE_DAYS_MS, with_generations
from partgather.session import checkpoint_root

SIZES = ("n_states", "n_parts", "n_keys_kept", "n_parts_kept")


def state_size_by_hour(messages: DataFrame, retention_ms: int = THREE_DAYS_MS) -> DataFrame:
    """One row per UTC ``hour`` with an arrival, as of the hour's end: ``n_states`` and ``n_parts`` that are
    held if idle state expires after ``retention_ms``, and ``n_keys_kept`` and ``n_parts_kept`` if it never does.

    Every part and generation adds to the hour in which it begins and is taken off in the hour in
    which it expires, so the sizes are running sums over one small row per hour."""
    checkpoint_root(messages.sparkSession)
    parts = with_generations(messages, retention_ms).groupBy("key", "generation", "message_index", hour_start(F.col("arrival_ms")).alias("hour"))
    parts = parts.agg(F.max("arrival_ms").alias("last")).checkpoint()

    def changes(rows: DataFrame, hour: Column | str, **by: Column | int) -> DataFrame:
        sizes = [F.sum(by.get(name, F.lit(0))).cast("bigint").alias(name) for name in SIZES]
        return rows.groupBy(F.col(hour).alias("hour") if isinstance(hour, str) else hour.alias("hour")).agg(*sizes)

    held = parts.groupBy("key", "generation", "message_index").agg(F.min("hour").alias("hour"), F.max("last").alias("last"))
    generations = held.groupBy("key", "generation").agg(F.min("hour").alias("hour"), F.max("last").alias("last"), F.count("*").alias("n"))
    kept = held.groupBy("key", "message_index").agg(F.min("hour").alias("hour"))
    expiry = hour_start(F.col("last") + F.lit(retention_ms + 1))
    steps = [
        changes(parts.select("hour").distinct(), "hour"),
        changes(held, "hour", n_parts=F.lit(1)),
        changes(generations, "hour", n_states=F.lit(1)),
        changes(generations, expiry, n_states=F.lit(-1), n_parts=-F.col("n")),
        changes(kept, "hour", n_parts_kept=F.lit(1)),
        changes(kept.groupBy("key").agg(F.min("hour").alias("hour")), "hour", n_keys_kept=F.lit(1)),
    ]
    hourly = reduce(DataFrame.union, steps).groupBy("hour").agg(*[F.sum(name).alias(name) for name in SIZES])
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = hourly.select("hour", *[F.sum(name).over(so_far).alias(name) for name in SIZES])
    return sizes.join(F.broadcast(parts.select("hour").distinct()), "hour", "left_semi")
