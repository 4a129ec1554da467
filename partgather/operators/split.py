"""Splitting requests into routed part records.

A request for N parts gets its key (the UTC second it was made), becomes N
numbered messages carrying N, and each message is routed to one input by a
hash of (key, part number). Requests made in the same second share a key
and merge when gathered. Requests with N <= 0 (or no N) send nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partgather.functions.json_codec import encode_key, encode_message_value
from partgather.functions.keys import route, utc_second_key


from partgather.operators.ranges import explode_range

TOPIC_PREFIX = "parts.in."


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id`` (repeated log rows are copies)."""
    return requests.groupBy("request_id").agg(
        F.first("requested_at").alias("requested_at"), F.first("to_complete_at").alias("to_complete_at")
    )


def stamp_request_keys(requests: DataFrame) -> DataFrame:
    """Receipts: ``request_id, key, to_complete_at`` (null total as 0), plus
    ``requested_at`` and the logged total ``logged_total``."""
    return distinct_requests(requests).select(
        "request_id",
        utc_second_key(F.col("requested_at")).alias("key"),
        F.coalesce(F.col("to_complete_at"), F.lit(0)).cast("int").alias("to_complete_at"),
        "requested_at",
        F.col("to_complete_at").alias("logged_total"),
    )


def expand_requests(receipts: DataFrame) -> DataFrame:
    """``request_id, message_index, key, to_complete_at, requested_at``: one row
    per part 1..N of each receipt."""
    rows = explode_range(
        receipts.select("request_id", "key", "to_complete_at", "requested_at"), "to_complete_at", "message_index"
    )
    return rows.select(
        "request_id", F.col("message_index").cast("int").alias("message_index"), "key", "to_complete_at", "requested_at"
    )


def route_messages(parts: DataFrame, n_routes: int = 3) -> DataFrame:
    """Add ``source`` in 1..n_routes, a function of (key, message_index) only."""
    return parts.withColumn("source", route(F.col("key"), F.col("message_index"), n_routes))


def part_records(routed: DataFrame) -> DataFrame:
    """Wire records of routed parts: ``topic, record_key, record_value`` added."""
    return routed.select(
        "*",
        F.concat(F.lit(TOPIC_PREFIX), F.col("source").cast("string")).alias("topic"),
        encode_key(F.col("key")).alias("record_key"),
        encode_message_value(F.col("message_index"), F.col("to_complete_at")).alias("record_value"),
    )


def requests_sharing_keys(receipts: DataFrame) -> DataFrame:
    """Keys claimed by two or more requests: ``key, n_requests,
    first_request_id, last_request_id, min_total, max_total``."""
    order = F.struct("requested_at", "request_id")
    per_key = receipts.groupBy("key").agg(
        F.count(F.lit(1)).cast("int").alias("n_requests"),
        F.min_by("request_id", order).alias("first_request_id"),
        F.max_by("request_id", order).alias("last_request_id"),
        F.min("to_complete_at").cast("int").alias("min_total"),
        F.max("to_complete_at").cast("int").alias("max_total"),
    )
    return per_key.where(F.col("n_requests") >= 2)


def requests_without_parts(receipts: DataFrame) -> DataFrame:
    """Requests whose logged total is null, zero or negative: ``request_id,
    key, to_complete_at`` (null kept)."""
    return receipts.where(F.col("logged_total").isNull() | (F.col("logged_total") <= 0)).select(
        "request_id", "key", F.col("logged_total").cast("int").alias("to_complete_at")
    )


def reconcile_deliveries(receipts: DataFrame, good: DataFrame) -> DataFrame:
    """Per request key: requests logged against parts that arrived.

    ``good`` holds decoded records (``key, message_index``). Returns ``key,
    n_requests, declared, max_declared, received, missing, extra_records``.
    Records are first reduced to one row per (key, part), so a hot key
    is spread before it meets the request summary.
    """
    order = F.struct("requested_at", "request_id")
    asked = receipts.where(F.col("to_complete_at") >= 1).groupBy("key").agg(
        F.count(F.lit(1)).cast("int").alias("n_requests"),
        F.max_by("to_complete_at", order).cast("int").alias("declared"),
        F.max("to_complete_at").cast("int").alias("max_declared"),
    )
    arrived = good.groupBy("key", "message_index").agg(F.count(F.lit(1)).alias("n"))
    # An inner join lets adaptive execution split a hot key on either side;
    # keys without arrivals are added back by the one-row-per-key join below.
    matched = arrived.join(asked.select("key", "max_declared"), "key")
    in_range = (F.col("message_index") >= 1) & (F.col("message_index") <= F.col("max_declared"))
    counts = matched.groupBy("key").agg(
        F.count(F.when(in_range, 1)).cast("int").alias("received"),
        F.sum(F.when(~in_range, F.col("n"))).cast("bigint").alias("extra_records"),
    )
    per_key = asked.join(counts, "key", "left").select(
        "key",
        "n_requests",
        "declared",
        "max_declared",
        F.coalesce(F.col("received"), F.lit(0)).alias("received"),
        F.coalesce(F.col("extra_records"), F.lit(0)).cast("bigint").alias("extra_records"),
    )
    return per_key.select(
        "key",
        "n_requests",
        "declared",
        "max_declared",
        "received",
        (F.col("max_declared") - F.col("received")).cast("int").alias("missing"),
        "extra_records",
    )


def record_summary(good: DataFrame) -> DataFrame:
    """Decoded records reduced to ``key, message_index, to_complete_at, first_at, last_seq``."""
    return good.groupBy("key", "message_index", "to_complete_at").agg(F.min("timestamp").alias("first_at"), F.max("seq").alias("last_seq"))


def request_outcomes(receipts: DataFrame, records: DataFrame) -> DataFrame:
    """What became of each request: ``request_id, key, to_complete_at, n_parts, outcome, last_part_at, released``.

    ``records`` is a :func:`record_summary`. A request owns the records with its key and total and a part number
    in range, so requests that share a key only share records if their totals agree. ``released`` tells
    whether the gatherer, which merges them by key, holds the key as complete."""
    own = records.where(F.col("message_index").between(1, F.col("to_complete_at"))).groupBy("key", "to_complete_at")
    own = own.agg(F.count(F.lit(1)).cast("int").alias("n_parts"), F.max("first_at").alias("last_part_at"))
    parts = records.groupBy("key", "message_index").agg(F.max(F.struct("last_seq", "to_complete_at")).alias("last"))
    gathered = parts.groupBy("key").agg((F.max("last")["to_complete_at"] == F.count(F.lit(1))).alias("released"))
    found = receipts.join(own, ["key", "to_complete_at"], "left").join(gathered, "key", "left")
    n_parts, total = F.coalesce("n_parts", F.lit(0)), F.col("to_complete_at")
    outcome = F.when(total <= 0, "empty").when(n_parts == total, "complete").otherwise("short")
    return found.select(
        "request_id",
        "key",
        "to_complete_at",
        n_parts.alias("n_parts"),
        outcome.alias("outcome"),
        F.when(outcome == "complete", F.col("last_part_at")).alias("last_part_at"),
        F.coalesce("released", F.lit(False)).alias("released"),
    )
