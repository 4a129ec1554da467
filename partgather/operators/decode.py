"""Decoding raw input records and setting bad ones aside.

Every record gets exactly one outcome, checked in this order:
``rejected_key`` (key bytes are not a JSON string or number),
``rejected_value`` (value bytes are not a valid message), ``dropped_key``
(no key, or JSON ``null``), ``dropped_value`` (no value, or JSON ``null``),
else ``good``. Rejected records keep their raw bytes and an error text so
they can be inspected and replayed; dropped records never reach the fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partgather.functions.json_codec import with_decoded_key, with_decoded_message

GOOD = "good"
REJECTED = ("rejected_key", "rejected_value")
DROPPED = ("dropped_key", "dropped_value")
OUTCOMES = (GOOD,) + REJECTED + DROPPED

#: Stored bytes of the input for one decoding task. Records are small and compress well, so that is several 100,000 of them.
TASK_BYTES = 8 << 20


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread records evenly before CPU-heavy decoding, also if they come in one file
    with a single row group. Every core has a task, and tasks do not grow with the
    input, as what follows may sort their rows (a write by outcome does).

    The size of the tables that ``df`` reads decides on the number; nothing runs. An
    estimate for ``df`` itself would multiply the sizes of joined tables. Micro-batches
    have no known size and stay as they are."""
    if df.isStreaming:
        return df
    tables = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(tables.apply(k).stats().sizeInBytes() for k in range(tables.size()))
    if size >= 1 << 60:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, -(-size // TASK_BYTES)), "topic", "partition", "offset")


def topic_source(topic):
    """Input number: the digit that ends the topic name."""
    return F.regexp_extract(topic, r"([0-9])$", 1).try_cast("int")


def decode_records(records: DataFrame) -> DataFrame:
    """Decode the key and value of every raw record.

    Adds ``decoded_key, message_index, to_complete_at, outcome, error``; the
    raw columns pass through. ``source`` is added from the topic name when the
    input has none.
    """
    df = with_decoded_message(with_decoded_key(spread_for_cpu(records), "key", "_k"), "value", "_v")
    outcome = (
        F.when(F.col("_k.state") == "bad", "rejected_key")
        .when(F.col("_v.state") == "bad", "rejected_value")
        .when(F.col("_k.state") == "null", "dropped_key")
        .when(F.col("_v.state") == "null", "dropped_value")
        .otherwise(GOOD)
    )
    error = F.when(F.col("_k.state") == "bad", F.col("_k.error")).when(F.col("_v.state") == "bad", F.col("_v.error"))
    good = outcome == GOOD
    if "source" not in records.columns:
        df = df.withColumn("source", topic_source(F.col("topic")))
    return df.select(
        *[c for c in df.columns if c not in ("_k", "_v")],
        F.when(good, F.col("_k.value")).alias("decoded_key"),
        F.when(good, F.col("_v.message_index")).alias("message_index"),
        F.when(good, F.col("_v.to_complete_at")).alias("to_complete_at"),
        outcome.alias("outcome"),
        error.alias("error"),
        # Catalyst pushes filters below projections by inlining their
        # expressions, which would repeat the JSON parse inside every filter
        # that reads the outcome. A nondeterministic column in this projection
        # keeps filters above it, so each record is parsed once.
        F.spark_partition_id().alias("decode_task"),
    )


def with_outcome(decoded: DataFrame, outcomes) -> DataFrame:
    """Rows of ``decoded`` whose outcome is one of ``outcomes``; the filter
    stays above the decoding projection (see :func:`decode_records`)."""
    return decoded.where(F.col("outcome").isin(*outcomes) & (F.col("decode_task") >= 0))


def decode_message_records(records: DataFrame) -> DataFrame:
    """One row per record that is not dropped: decoded fields for good records,
    ``rejected`` and an error for bad ones.

    Returns ``topic, partition, offset, source, key, message_index,
    to_complete_at, rejected, error``.
    """
    d = with_outcome(decode_records(records), (GOOD,) + REJECTED)
    return d.select(
        "topic",
        "partition",
        "offset",
        F.col("source").cast("int").alias("source"),
        F.col("decoded_key").alias("key"),
        "message_index",
        "to_complete_at",
        F.col("outcome").isin(*REJECTED).alias("rejected"),
        "error",
    )


def skip_malformed(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded records into good messages and rejected records.

    The rejected frame is ``topic, partition, offset, key, value, error`` with
    the raw bytes unchanged; the good frame holds the decoded messages.
    Rejected, good and dropped records account for every record once.
    """
    rejected = with_outcome(decoded, REJECTED).select(
        "topic", "partition", "offset", "key", "value", "error"
    )
    return good_messages(decoded), rejected


def good_messages(decoded: DataFrame) -> DataFrame:
    """Good records as messages, ordered for folding.

    Returns ``topic, partition, offset, key, source, arrival_ms,
    message_index, to_complete_at, timestamp, seq`` where ``seq`` is the
    record order ``(timestamp, topic, partition, offset)`` and ``arrival_ms``
    the record time in epoch milliseconds.
    """
    good = with_outcome(decoded, (GOOD,))
    return good.select(
        "topic",
        "partition",
        "offset",
        F.col("decoded_key").alias("key"),
        F.col("source").cast("int").alias("source"),
        F.unix_millis("timestamp").alias("arrival_ms"),
        "message_index",
        "to_complete_at",
        "timestamp",
        record_order().alias("seq"),
    )


def record_order():
    """Fold order of input records: create time, then topic, partition, offset."""
    return F.struct(F.col("timestamp"), F.col("topic"), F.col("partition"), F.col("offset"))


def outcome_counts(records: DataFrame) -> DataFrame:
    """Records per topic and outcome: ``topic, outcome, n_records``."""
    return decode_records(records).groupBy("topic", "outcome").agg(F.count(F.lit(1)).alias("n_records"))


def read_keyed_streams(records: DataFrame, topics: DataFrame) -> DataFrame:
    """Raw records of the topics the catalogue lists as inputs, each tagged with
    its input number and arrival time. Nothing is parsed.

    Returns ``topic, partition, offset, key, value, timestamp, source,
    arrival_ms``. The catalogue is joined on topic; Spark broadcasts it only
    when its size estimate is under the broadcast threshold.
    """
    inputs = topics.where(F.col("role") == "input").select("topic", F.col("source").cast("int").alias("source"))
    return records.join(inputs, "topic").select(
        "topic",
        "partition",
        "offset",
        "key",
        "value",
        "timestamp",
        "source",
        F.unix_millis("timestamp").alias("arrival_ms"),
    )
