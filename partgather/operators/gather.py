"""The gather: fold every input into one aggregate per key.

The reference fold is sequential: for each message in arrival order it
upserts ``message_index -> arrival time`` into an insertion-ordered map and
overwrites the declared total. With ``seq`` as the order the fold becomes a
plain aggregation, because every field it produces has a closed form:

* a part's place in the map is its first (lowest-seq) arrival,
* a part's time is the arrival of its last (highest-seq) message,
* the declared total is that of the key's last message,
* the number of parts is the number of distinct part numbers.

So the fold runs as two aggregations. The first, on ``(key, message_index)``,
is partial (map-side) and spreads a hot key over as many tasks as it has
parts; copies and resends collapse there. Only then is each key's list of
distinct parts gathered, which is exactly the size of the key's payload.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partgather.functions.payload import ordered_parts, render_payload
from partgather.operators.messages import keyed_messages


def union_inputs(*inputs: DataFrame) -> DataFrame:
    """Union any number of message inputs by column name. A key may appear on
    one input only; the union never multiplies rows."""
    if not inputs:
        raise ValueError("at least one input is required")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), inputs)


def part_states(messages: DataFrame, count_messages: str | None = None) -> DataFrame:
    """One row per (key, part): ``key, message_index, first_seq, last_seq,
    arrival_ms`` (of the part's last message) and ``last_total`` (the declared
    total on the part's last message). With ``count_messages`` also
    ``n_messages``, the part's messages: ``"distinct"`` counts distinct
    ``seq`` (copies count once), ``"rows"`` counts rows, for inputs whose rows
    are already unique (such as topic records) and need no distinct count."""
    if count_messages not in (None, "distinct", "rows"):
        raise ValueError(count_messages)
    extra = []
    if count_messages == "distinct":
        extra = [F.count_distinct("seq").alias("n_messages")]
    elif count_messages == "rows":
        extra = [F.count(F.lit(1)).alias("n_messages")]
    return (
        keyed_messages(messages)
        .groupBy("key", "message_index")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.max_by("arrival_ms", "seq").alias("arrival_ms"),
            F.max_by("to_complete_at", "seq").alias("last_total"),
            *extra,
        )
    )


def aggregates_from_parts(parts: DataFrame) -> DataFrame:
    """Key aggregates from :func:`part_states` rows.

    Returns ``key, completed_at, n_parts, parts, payload_json, last_seq`` and,
    when the parts carry ``n_messages``, ``version`` (messages folded).
    """
    extra = [F.sum("n_messages").cast("bigint").alias("version")] if "n_messages" in parts.columns else []
    agg = parts.groupBy("key").agg(
        *extra,
        F.max_by("last_total", "last_seq").alias("completed_at"),
        F.count(F.lit(1)).cast("int").alias("n_parts"),
        F.max("last_seq").alias("last_seq"),
        ordered_parts(
            F.collect_list(
                F.struct(
                    F.col("first_seq").alias("first_seq"),
                    F.col("message_index").alias("message_index"),
                    F.col("arrival_ms").alias("arrival_ms"),
                )
            )
        ).alias("parts"),
    )
    return agg.select(
        "key",
        F.col("completed_at").cast("int").alias("completed_at"),
        "n_parts",
        "parts",
        render_payload(F.col("parts")).alias("payload_json"),
        "last_seq",
        *(["version"] if extra else []),
    )


def cogroup_streams(*inputs: DataFrame) -> DataFrame:
    """Fold the messages of all inputs into one aggregate per key.

    The result does not depend on which input a message came from or on the
    physical order of rows. Returns ``key, completed_at, n_parts, parts,
    payload_json, last_seq``.
    """
    return aggregates_from_parts(part_states(union_inputs(*inputs)))


def assemble_payload(messages: DataFrame) -> DataFrame:
    """Each key's ordered parts: ``key, n_parts, parts, payload_json``."""
    return cogroup_streams(messages).select("key", "n_parts", "parts", "payload_json")


def latest_target(messages: DataFrame) -> DataFrame:
    """Each key's declared total as set by its most recent message:
    ``key, completed_at, last_seq``. Zero and negative totals are kept."""
    return (
        keyed_messages(messages)
        .groupBy("key")
        .agg(F.max_by("to_complete_at", "seq").cast("int").alias("completed_at"), F.max("seq").alias("last_seq"))
    )


def is_complete(completed_at: str = "completed_at", n_parts: str = "n_parts"):
    """The completion predicate: the number of distinct parts equals the
    latest declared total. Equality, not ``>=``: one part too many undoes it,
    and a total of zero or less never completes (a key has at least one part)."""
    return F.col(completed_at) == F.col(n_parts)


def filter_completed(aggregates: DataFrame) -> DataFrame:
    """Keep the complete keys of an aggregate table."""
    return aggregates.where(is_complete())


def completion_status(aggregates: DataFrame) -> DataFrame:
    """Classify each key: ``complete``, ``short`` of its total, or ``over`` it.

    Returns ``key, completed_at, n_parts, status, missing``; ``missing`` is
    the shortfall of a short key and 0 otherwise.
    """
    status = (
        F.when(F.col("n_parts") == F.col("completed_at"), "complete")
        .when(F.col("n_parts") < F.col("completed_at"), "short")
        .otherwise("over")
    )
    missing = F.when(F.col("n_parts") < F.col("completed_at"), F.col("completed_at") - F.col("n_parts")).otherwise(0)
    return aggregates.select(
        "key", "completed_at", "n_parts", status.alias("status"), missing.cast("int").alias("missing")
    )


def status_counts(status: DataFrame) -> DataFrame:
    """Keys and parts per completion status: ``status, n_keys, n_parts_total``."""
    return status.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_keys"), F.sum("n_parts").cast("bigint").alias("n_parts_total")
    )


def repeated_parts(messages: DataFrame) -> DataFrame:
    """Keys with a part delivered by two or more distinct messages.

    Returns ``key, n_repeated_parts, n_extra_messages, max_copies``.
    """
    per_part = (
        keyed_messages(messages).groupBy("key", "message_index").agg(F.count_distinct("seq").alias("copies"))
    )
    per_key = per_part.groupBy("key").agg(
        F.count(F.when(F.col("copies") > 1, 1)).cast("int").alias("n_repeated_parts"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("n_extra_messages"),
        F.max("copies").cast("int").alias("max_copies"),
    )
    return per_key.where(F.col("n_repeated_parts") > 0)
