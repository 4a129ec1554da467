"""Message hygiene, grouping by key and per-input audit counts.

Messages carry ``key, source, seq, arrival_ms, message_index,
to_complete_at``. ``seq`` orders a key's messages and identifies a message:
rows that share it are copies. Keys compare exactly, so the empty string and
keys with spaces are ordinary keys; only a null key is left out.

Copies are removed by grouping on ``(key, seq)``, which spreads a hot key
over many tasks and combines copies map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["seq", "key", "source", "arrival_ms", "message_index", "to_complete_at"]


def keyed_messages(messages: DataFrame) -> DataFrame:
    """Messages that can be folded: those with a key. Copies are kept; the
    aggregations downstream are insensitive to them."""
    return messages.where(F.col("key").isNotNull())


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message (``seq``) of the keyed messages."""
    cols = [c for c in MESSAGE_COLUMNS if c in messages.columns]
    keyed = keyed_messages(messages)
    others = [c for c in cols if c not in ("key", "seq")]
    # Copies are identical, so any representative will do; first() keeps the
    # aggregation partial (map-side) and does not sort.
    return keyed.groupBy("key", "seq").agg(*[F.first(c).alias(c) for c in others]).select(*cols)


def group_by_key(messages: DataFrame) -> DataFrame:
    """One row per key: distinct messages, distinct inputs, first and last seq.

    Returns ``key, n_messages, n_sources, first_seq, last_seq``.
    """
    per_message = keyed_messages(messages).groupBy("key", "seq").agg(F.first("source").alias("source"))
    return per_message.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("source").cast("int").alias("n_sources"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def source_mix(messages: DataFrame) -> DataFrame:
    """Per key and input: distinct messages and distinct part numbers.

    Returns ``key, source, n_messages, n_parts``. A part sent on two inputs
    counts on both.
    """
    per_part = (
        keyed_messages(messages)
        .groupBy("key", "source", "message_index")
        .agg(F.count_distinct("seq").alias("n_messages"))
    )
    return per_part.groupBy("key", "source").agg(
        F.sum("n_messages").cast("bigint").alias("n_messages"),
        F.count(F.lit(1)).cast("int").alias("n_parts"),
    )


def input_counts(messages: DataFrame) -> DataFrame:
    """Audit counts per input: distinct messages and distinct keys.

    Returns ``source, n_messages, n_keys``.
    """
    per_message = keyed_messages(messages).select("source", "key", "seq").distinct()
    per_key = per_message.groupBy("source", "key").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("source").agg(
        F.sum("n").cast("bigint").alias("n_messages"),
        F.count(F.lit(1)).cast("bigint").alias("n_keys"),
    )


def input_metrics(prefix: str) -> list[Column]:
    """A row count for every input number; it is the digit that ends a topic's name."""
    return [F.count(F.when(F.col("source") == s, 1)).alias(f"{prefix}{s}") for s in range(10)]


def tap_inputs(messages: DataFrame, name: str = "tap_inputs"):
    """Attach per-input counters to ``messages`` without changing its rows.

    Returns ``(messages, observation)``; the observation's ``get`` holds the
    number of rows per input after the first action on the returned frame.
    Spark's ``observe`` counts rows as they flow, in the same pass as the job.
    """
    from pyspark.sql import Observation

    obs = Observation(name)
    return messages.observe(obs, F.count(F.lit(1)).alias("rows"), *input_metrics("rows_source_")), obs
