"""The gatherer's stored state: decoding its backup records, restoring the
current tables, merging changes and resuming a fold from a snapshot.

Backup records are the change logs of the two state tables: the value is the
key's JSON aggregate, or null for a delete. Within a table a key always sits
in one partition, so its latest record is the one with the largest offset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partgather.functions.json_codec import with_decoded_aggregate, with_decoded_key
from partgather.sources.sinks import latest_by

AGGREGATE_STORE = "parts-gather-agg-changelog"
COMPLETED_STORE = "parts-gather-done-changelog"


def render_stored_payload(entries):
    """``{"i":"v",...}`` for decoded stored entries, values JSON-escaped."""
    body = F.array_join(
        F.transform(
            entries,
            lambda e: F.concat(
                F.lit('"'), e["message_index"].cast("string"), F.lit('":'), F.to_json(e["value"].cast("variant"))
            ),
        ),
        ",",
    )
    return F.when(entries.isNotNull(), F.concat(F.lit("{"), body, F.lit("}")))


def decode_stored_aggregates(store_records: DataFrame) -> DataFrame:
    """One row per distinct backup record (copies collapse).

    Returns ``topic, partition, offset, timestamp, key, is_delete, rejected,
    completed_at, n_parts, payload_json, entries``.
    """
    ident = ["topic", "partition", "offset"]
    distinct = store_records.groupBy(*ident).agg(
        F.first("key").alias("key"), F.first("value").alias("value"), F.first("timestamp").alias("timestamp")
    )
    df = with_decoded_aggregate(with_decoded_key(distinct, "key", "_k"), "value", "_v")
    key_ok = F.col("_k.state") == "ok"
    is_delete = F.col("value").isNull()
    rejected = ~key_ok | (F.col("_v.state") == "bad")
    live = ~rejected & ~is_delete
    return df.select(
        *ident,
        "timestamp",
        F.when(key_ok, F.col("_k.value")).alias("key"),
        is_delete.alias("is_delete"),
        rejected.alias("rejected"),
        F.when(live, F.col("_v.completed_at")).alias("completed_at"),
        F.when(live, F.size("_v.entries")).cast("int").alias("n_parts"),
        F.when(live, render_stored_payload(F.col("_v.entries"))).alias("payload_json"),
        F.when(live, F.col("_v.entries")).alias("entries"),
    )


def aggregate_versions(store_records: DataFrame, recent: int) -> DataFrame:
    """Backup records of the aggregates table as versions of their keys, deletes included.

    ``place`` orders the versions of a key: by offset, then partition, then ``recent``, the
    number of the backup they come from. Returns ``key, place, is_delete, completed_at,
    n_parts, payload_json``."""
    decoded = decode_stored_aggregates(store_records.where(F.col("topic") == AGGREGATE_STORE))
    place = F.struct("offset", "partition", F.lit(recent).alias("recent")).alias("place")
    versions = decoded.where(~F.col("rejected") & F.col("key").isNotNull())
    return versions.select("key", place, "is_delete", "completed_at", "n_parts", "payload_json")


def latest_store_state(decoded: DataFrame) -> DataFrame:
    """Current contents of the stored tables: per topic and key the record with
    the largest offset wins; a winning delete removes the key.

    Returns ``topic, key, completed_at, n_parts, payload_json, entries,
    timestamp`` (the winning record's time).
    """
    valid = decoded.where(~F.col("rejected"))
    winners = latest_by(valid, ["topic", "key"], "offset")
    return winners.where(~F.col("is_delete")).select(
        "topic", "key", "completed_at", "n_parts", "payload_json", "entries", "timestamp"
    )


def merge_completed(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge completion changes into a completed-keys table.

    ``target`` has ``key, completed_at, payload_json``; ``changes`` has
    ``key, seq, op, completed_at, payload_json``. Per key the highest-seq change
    decides: an upsert replaces the row, a delete removes it; keys without
    changes keep their row. Applying the same changes twice gives the same
    table. Returns ``key, completed_at, payload_json, origin``.
    """
    last = latest_by(changes.select("key", "seq", "op", "completed_at", "payload_json"), ["key"], "seq")
    kept = target.join(last.select("key"), "key", "left_anti").select(
        "key", "completed_at", "payload_json", F.lit("store").alias("origin")
    )
    upserted = last.where(F.col("op") == "upsert").select(
        "key", "completed_at", "payload_json", F.lit("changelog").alias("origin")
    )
    return kept.unionByName(upserted)


def resume_from_snapshot(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """Continue a fold from stored aggregates.

    ``snapshot`` has ``key, completed_at, entries, timestamp`` (stored parts in
    order, as text); ``records`` are good messages with ``key, seq,
    message_index, to_complete_at, arrival_ms, timestamp``. Records of a key
    later than its snapshot time are folded: a part takes the record's
    arrival time as text, keeping its place if present, else it is appended in
    first-arrival order; the declared total becomes the last record's. Keys
    without a snapshot fold all their records.

    Returns ``key, completed_at, n_parts, payload_json, is_complete``.
    """
    snap = snapshot.select("key", F.col("completed_at").alias("snap_total"), F.col("timestamp").alias("snap_ts"), "entries")
    fresh = (
        records.join(snap.select("key", "snap_ts"), "key", "left")
        .where(F.col("snap_ts").isNull() | (F.col("timestamp") > F.col("snap_ts")))
        .drop("snap_ts")
    )
    new_parts = fresh.groupBy("key", "message_index").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max_by("arrival_ms", "seq").alias("arrival_ms"),
        F.max_by("to_complete_at", "seq").alias("last_total"),
    )
    stored_parts = snap.select("key", F.posexplode("entries").alias("pos", "e")).select(
        "key", F.col("e.message_index").alias("message_index"), "pos", F.col("e.value").alias("stored_value")
    )
    merged = stored_parts.join(new_parts, ["key", "message_index"], "full_outer").select(
        "key",
        "message_index",
        F.coalesce(F.col("arrival_ms").cast("string"), F.col("stored_value")).alias("value"),
        F.struct(
            F.col("pos").isNull().alias("appended"), F.col("pos").alias("pos"), F.col("first_seq").alias("first_seq")
        ).alias("place"),
        "last_seq",
        "last_total",
    )
    per_key = merged.groupBy("key").agg(
        F.max_by("last_total", "last_seq").alias("new_total"),
        F.count(F.lit(1)).cast("int").alias("n_parts"),
        F.transform(
            F.array_sort(F.collect_list(F.struct("place", "message_index", "value"))),
            lambda x: F.struct(x["message_index"].alias("message_index"), x["value"].alias("value")),
        ).alias("parts"),
    )
    # A snapshot with an empty payload and no later records still yields its key.
    out = per_key.join(snap.select("key", "snap_total"), "key", "full_outer")
    total = F.coalesce(F.col("new_total"), F.col("snap_total")).cast("int")
    n_parts = F.coalesce(F.col("n_parts"), F.lit(0))
    parts = F.coalesce(F.col("parts"), F.array().cast("array<struct<message_index:int,value:string>>"))
    return out.select(
        "key",
        total.alias("completed_at"),
        n_parts.alias("n_parts"),
        render_stored_payload(parts).alias("payload_json"),
        (total == n_parts).alias("is_complete"),
    )



def latest_snapshots(store_records: list[DataFrame]) -> DataFrame:
    """Newest backup of every key in the aggregates table, from backups given oldest first:
    ``key, taken_at, entries``. Keys whose newest record is a delete have none."""
    versions = [
        decode_stored_aggregates(records.where(F.col("topic") == AGGREGATE_STORE)).select(
            "key", F.struct("offset", "partition", F.lit(n).alias("backup")).alias("place"), "timestamp", "is_delete", "rejected", "entries"
        )
        for n, records in enumerate(store_records)
    ]
    valid = reduce(DataFrame.unionByName, versions).where(~F.col("rejected") & F.col("key").isNotNull())
    return latest_by(valid, ["key"], "place").where(~F.col("is_delete")).select("key", F.col("timestamp").alias("taken_at"), "entries")


def parts_lost_on_restore(snapshots: DataFrame, good: DataFrame) -> DataFrame:
    """Parts that a gatherer restarted from ``snapshots`` would never see again: they arrived by the time of
    their key's snapshot, but are not in it, and no later record repeats them.

    Returns ``key, message_index, n_records, last_at``."""
    arrived = good.groupBy("key", "message_index").agg(
        F.count_distinct("topic", "partition", "offset").alias("n_records"), F.max("timestamp").alias("last_at")
    )
    early = arrived.join(snapshots.select("key", "taken_at"), "key").where("last_at <= taken_at")
    kept = snapshots.select("key", F.explode("entries.message_index").alias("message_index"))
    return early.join(kept, ["key", "message_index"], "left_anti").select("key", "message_index", "n_records", "last_at")
