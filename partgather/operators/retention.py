"""Opt-in state retention: generations, expiry and idle keys.

By default a key's state lives forever. With a retention period, a message
that arrives more than ``retention_ms`` after the key's previous message
(in ``seq`` order, measured in ``arrival_ms``) restarts the key: a new
*generation* begins with an empty aggregate. As of the latest arrival ``T``
in the data, keys whose last arrival is older than ``T - retention_ms`` have
expired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partgather.operators.gather import part_states
from partgather.operators.messages import distinct_messages
from partgather.operators.ordered import DEFAULT_ROWS_PER_CHUNK, keyed_scan, plan_chunks

THREE_DAYS_MS = 259_200_000


def with_generations(
    messages: DataFrame, retention_ms: int = THREE_DAYS_MS, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> DataFrame:
    """Distinct messages with ``generation`` (from 1, in seq order per key)."""
    msgs = distinct_messages(messages)
    # Chunks are sized on the raw input: counting it needs no shuffle.
    chunker = plan_chunks(messages.where(F.col("key").isNotNull()), F.col("seq"), rows_per_chunk)
    rows = chunker.assign(msgs, F.col("seq"))
    gaps = keyed_scan(rows, "key", ["seq"], chunker.n_chunks, lasts=("arrival_ms",))
    restart = (
        F.col("prev_arrival_ms").isNull() | ((F.col("arrival_ms") - F.col("prev_arrival_ms")) > F.lit(retention_ms))
    ).cast("int")
    flagged = gaps.withColumn("restart", restart).drop("prev_arrival_ms")
    numbered = keyed_scan(flagged, "key", ["seq"], chunker.n_chunks, sums=("restart",))
    return numbered.withColumn("generation", F.col("cum_restart").cast("int")).drop(
        "cum_restart", "tot_restart", "restart"
    )


def key_generations(messages: DataFrame, retention_ms: int = THREE_DAYS_MS) -> DataFrame:
    """One row per key and generation: ``key, generation, start_seq, end_seq,
    n_messages, n_parts, completed_at, is_complete``."""
    gens = with_generations(messages, retention_ms)
    per_part = gens.groupBy("key", "generation", "message_index").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("seq").alias("lo"),
        F.max("seq").alias("hi"),
        F.max_by("to_complete_at", "seq").alias("tc"),
    )
    per_gen = per_part.groupBy("key", "generation").agg(
        F.min("lo").alias("start_seq"),
        F.max("hi").alias("end_seq"),
        F.sum("n").cast("bigint").alias("n_messages"),
        F.count(F.lit(1)).cast("int").alias("n_parts"),
        F.max_by("tc", "hi").cast("int").alias("completed_at"),
    )
    return per_gen.withColumn("is_complete", F.col("completed_at") == F.col("n_parts"))


def expire_state(messages: DataFrame, retention_ms: int = THREE_DAYS_MS) -> DataFrame:
    """Live keys as of the latest arrival, each over its latest generation:
    ``key, start_seq, completed_at, n_parts``."""
    gens = key_generations(messages, retention_ms)
    keyed = messages.where(F.col("key").isNotNull())
    latest_arrival = keyed.select(F.max("arrival_ms")).scalar()
    last_seen = keyed.groupBy("key").agg(F.max("arrival_ms").alias("last_arrival_ms"))
    live = last_seen.where(F.col("last_arrival_ms") >= latest_arrival - F.lit(retention_ms))
    newest = gens.groupBy("key").agg(
        F.max_by(F.struct("start_seq", "completed_at", "n_parts"), "generation").alias("g")
    )
    return newest.join(live.select("key"), "key").select(
        "key", F.col("g.start_seq").alias("start_seq"), F.col("g.completed_at").alias("completed_at"),
        F.col("g.n_parts").alias("n_parts")
    )


def idle_keys(messages: DataFrame, retention_ms: int = THREE_DAYS_MS) -> DataFrame:
    """Keys idle for longer than the retention period before the latest arrival:
    ``key, last_arrival_ms, idle_ms, was_complete`` (full-history aggregate)."""
    keyed = messages.where(F.col("key").isNotNull())
    latest_arrival = keyed.select(F.max("arrival_ms")).scalar()
    agg = part_states(keyed).groupBy("key").agg(
        F.max_by("last_total", "last_seq").alias("completed_at"), F.count(F.lit(1)).alias("n_parts")
    )
    last_seen = keyed.groupBy("key").agg(F.max("arrival_ms").alias("last_arrival_ms"))
    idle = last_seen.where(F.col("last_arrival_ms") < latest_arrival - F.lit(retention_ms))
    return idle.join(agg.select("key", "completed_at", "n_parts"), "key").select(
        "key",
        "last_arrival_ms",
        (latest_arrival - F.col("last_arrival_ms")).alias("idle_ms"),
        (F.col("completed_at") == F.col("n_parts")).alias("was_complete"),
    )
