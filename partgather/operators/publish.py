"""Writing keyed records, one folder per input topic.

Records are written with the columns of a topic source (``key`` and
``value`` bytes, ``topic``, ``offset``, ``timestamp``), so a file-backed
input reads them back exactly like a broker would deliver them. A failed
write fails the job: Spark's file commit protocol makes the folder either
hold the whole output or nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partgather.functions.json_codec import encode_key, encode_message_value


def message_records(messages: DataFrame, topic_prefix: str = "parts.in.") -> DataFrame:
    """Typed messages as wire records: ``topic, offset, key, value, timestamp``.

    ``offset`` is the message's ``seq`` and ``timestamp`` its arrival time, so
    order and arrival survive the round trip. Copies of a message collapse.
    """
    distinct = messages.where(F.col("key").isNotNull()).groupBy("seq").agg(
        F.first("key").alias("key"),
        F.first("source").alias("source"),
        F.first("arrival_ms").alias("arrival_ms"),
        F.first("message_index").alias("message_index"),
        F.first("to_complete_at").alias("to_complete_at"),
    )
    return distinct.select(
        F.concat(F.lit(topic_prefix), F.col("source").cast("string")).alias("topic"),
        F.col("seq").alias("offset"),
        F.encode(encode_key(F.col("key")), "UTF-8").alias("key"),
        F.encode(encode_message_value(F.col("message_index"), F.col("to_complete_at")), "UTF-8").alias("value"),
        F.timestamp_millis(F.col("arrival_ms")).alias("timestamp"),
    )


def publish_records(records: DataFrame, path: str) -> None:
    """Write records to ``path``, one ``topic=<name>`` folder per topic."""
    records.write.mode("append").partitionBy("topic").parquet(path)


def read_published(spark, path: str) -> DataFrame:
    """Published records read back: ``topic, offset, key, value, timestamp``."""
    return spark.read.parquet(path).select("topic", "offset", "key", "value", "timestamp")
