"""History of aggregates, from which any version of any key can be rebuilt.

The history has one small row per message, never a payload, so it grows with the messages. An aggregate
is the fold of its key's messages up to its version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partgather.operators.gather import aggregates_from_parts, part_states
from partgather.operators.running import message_steps


def message_history(messages: DataFrame) -> DataFrame:
    """``key, version, seq, message_index, arrival_ms, to_complete_at, op`` of every distinct message."""
    steps, _ = message_steps(messages)
    return steps.select("key", "version", "seq", "message_index", "arrival_ms", "to_complete_at", "op")


def aggregates_at(history: DataFrame, versions: DataFrame) -> DataFrame:
    """The aggregates of the keys in ``versions`` (``key, version``) as they were at that version."""
    folded = history.withColumnRenamed("version", "at").join(versions, "key").where(F.col("at") <= F.col("version"))
    return aggregates_from_parts(part_states(folded, count_messages="rows"))


def undone_keys(history: DataFrame) -> DataFrame:
    """Keys that were complete until a message undid it, and have not been since.

    Returns ``key, version`` (of the last complete aggregate), ``undone_seq, undone_index``."""
    change = F.when(F.col("op").isNotNull(), F.struct("seq", "op", "message_index"))
    last = history.groupBy("key").agg(F.max(change).alias("last"), F.max(F.when(F.col("op") == "upsert", F.col("version"))).alias("version"))
    return last.where("last.op = 'delete'").select("key", "version", F.col("last.seq").alias("undone_seq"), F.col("last.message_index").alias("undone_index"))
