"""Typed readers for the gatherer's tables.

Every reader declares its schema up front, so files are never sampled for
inference and a column that drifts in type fails loudly at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from partgather.session import table_path

# Raw record as read from an input topic (the columns of Spark's Kafka source).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField(
            "headers",
            T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])),
        ),
    ]
)

# Raw backup record of a gatherer state table.
STORE_RECORD_SCHEMA = T.StructType([f for f in RECORD_SCHEMA.fields if f.name != "headers"])

# Raw input record that an earlier decoder refused.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("quarantined_at", T.TimestampType()),
    ]
)

# Decoded message as a file source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("source", T.IntegerType()),
        T.StructField("arrival_ms", T.LongType()),
        T.StructField("message_index", T.IntegerType()),
        T.StructField("to_complete_at", T.IntegerType()),
    ]
)

# Logged request for N parts.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("to_complete_at", T.IntegerType()),
    ]
)

# Topic catalogue.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("source", T.IntegerType()),
        T.StructField("role", T.StringType()),
        T.StructField("partitions", T.IntegerType()),
        T.StructField("retention_ms", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "topic_records": RECORD_SCHEMA,
    "store_records": STORE_RECORD_SCHEMA,
    "recent_store_records": STORE_RECORD_SCHEMA,
    "quarantined_records": QUARANTINE_SCHEMA,
    "part_messages": MESSAGE_SCHEMA,
    "part_requests": REQUEST_SCHEMA,
    "input_topics": TOPIC_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "part_messages")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "part_requests")


def read_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def read_store_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_records")


def read_input_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "input_topics")
