"""Jobs over the request log (``part_requests``): receipts, splitting into
routed part records, publishing them, and reconciling with what arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partgather.operators import decode, gather, missing, publish, split
from partgather.session import scratch_path
from partgather.sources.tables import read_messages, read_requests, read_topic_records


def stamp_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's key (its UTC second) and declared part count, as a receipt."""
    return split.stamp_request_keys(read_requests(spark, data_dir)).select("request_id", "key", "to_complete_at")


def expand_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request for N parts as N numbered messages under its key."""
    receipts = split.stamp_request_keys(read_requests(spark, data_dir))
    return split.expand_requests(receipts).select("request_id", "message_index", "key", "to_complete_at")


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanded messages assigned to one of three inputs by (key, part)."""
    parts = split.expand_requests(split.stamp_request_keys(read_requests(spark, data_dir)))
    return split.route_messages(parts, 3).select("request_id", "message_index", "key", "to_complete_at", "source")


def split_requests_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every logged request into part records routed over the three input
    topics and publish them, one folder per topic; returns the published rows.
    The receipts (key, N per request) are written beside them."""
    receipts = split.stamp_request_keys(read_requests(spark, data_dir))
    records = split.part_records(split.route_messages(split.expand_requests(receipts), 3))
    out = scratch_path(spark, "split")
    receipts.select("request_id", "key", "to_complete_at").write.parquet(f"{out}/receipts")
    records.select("topic", "request_id", "message_index", "record_key", "record_value").write.partitionBy(
        "topic"
    ).parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records").select(
        "request_id", "message_index", "topic", "record_key", "record_value"
    )


def requests_sharing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys claimed by more than one request made in the same second."""
    return split.requests_sharing_keys(split.stamp_request_keys(read_requests(spark, data_dir)))


def requests_without_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that send no parts: total zero, negative or missing."""
    return split.requests_without_parts(split.stamp_request_keys(read_requests(spark, data_dir)))


def request_delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged requests against the parts that arrived on the input topics, per key."""
    receipts = split.stamp_request_keys(read_requests(spark, data_dir))
    good = decode.good_messages(decode.decode_records(read_topic_records(spark, data_dir)))
    return split.reconcile_deliveries(receipts, good)


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every request: complete and when, or short, also where requests share a key."""
    receipts = split.stamp_request_keys(read_requests(spark, data_dir)).select("request_id", "key", "to_complete_at")
    summary = split.record_summary(decode.good_messages(decode.decode_records(read_topic_records(spark, data_dir))))
    path = scratch_path(spark, "record-summary")
    summary.write.parquet(path)  # two branches read it, and records are decoded once
    return split.request_outcomes(receipts, spark.read.schema(summary.schema).parquet(path))


def resend_missing_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the part records that requests lost on the way once more, one folder per topic, so that
    their keys complete. Keys that this cannot complete are listed beside them in ``unrepairable``."""
    receipts = split.stamp_request_keys(read_requests(spark, data_dir))
    good = decode.good_messages(decode.decode_records(read_topic_records(spark, data_dir)))
    ranges, unrepairable = missing.repairable_gaps(receipts, good)
    numbers = F.explode(F.sequence("first", "last")).alias("message_index")
    parts = ranges.select("key", F.col("total").alias("to_complete_at"), numbers)
    records = split.part_records(split.route_messages(parts, 3))
    out = scratch_path(spark, "resend")
    unrepairable.write.parquet(f"{out}/unrepairable")
    records = records.select("key", "message_index", "topic", "record_key", "record_value")
    records.write.partitionBy("topic").parquet(f"{out}/records")
    return spark.read.schema(records.schema).parquet(f"{out}/records").select(records.columns)


def split_then_gather_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the logged requests into routed messages and gather them again:
    every key with exactly one request must complete."""
    receipts = split.stamp_request_keys(read_requests(spark, data_dir))
    routed = split.route_messages(split.expand_requests(receipts), 3)
    msgs = routed.select(
        "key",
        "source",
        F.struct("requested_at", "request_id", "message_index").alias("seq"),
        F.unix_millis("requested_at").alias("arrival_ms"),
        "message_index",
        "to_complete_at",
    )
    inputs = [msgs.where(F.col("source") == s) for s in (1, 2, 3)]
    agg = gather.cogroup_streams(*inputs)
    n_requests = receipts.where(F.col("to_complete_at") >= 1).groupBy("key").agg(
        F.count(F.lit(1)).cast("int").alias("n_requests")
    )
    return agg.join(n_requests, "key").select(
        "key", "n_requests", "completed_at", "n_parts", gather.is_complete().alias("is_complete")
    )


def encode_message_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed messages as JSON key and value text in the wire format."""
    from partgather.functions.json_codec import encode_key, encode_message_value

    msgs = read_messages(spark, data_dir).where(F.col("key").isNotNull())
    distinct = msgs.groupBy("seq").agg(
        F.first("key").alias("key"), F.first("message_index").alias("i"), F.first("to_complete_at").alias("n")
    )
    return distinct.select(
        "seq", encode_key(F.col("key")).alias("key_json"), encode_message_value(F.col("i"), F.col("n")).alias("value_json")
    )


def encode_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's aggregate as the JSON value the gatherer stores."""
    from partgather.functions.json_codec import encode_aggregate_value, encode_key

    agg = gather.cogroup_streams(read_messages(spark, data_dir))
    return agg.select(
        "key",
        encode_key(F.col("key")).alias("key_json"),
        encode_aggregate_value(F.col("completed_at"), F.col("payload_json")).alias("value_json"),
    )


def publish_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode messages and write them as keyed records, one folder per input;
    returns the records read back."""
    out = scratch_path(spark, "published")
    publish.publish_records(publish.message_records(read_messages(spark, data_dir)), out)
    return publish.read_published(spark, out)
