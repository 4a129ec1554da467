"""Requests that did not complete in time, reported as both streams come in.

The request log and the input topics are read by one query. A request key is abandoned if it is not
complete by its deadline, which is over once any record is that late. Either stream may run ahead and
records may come late, so every batch judges anew the keys that it touches and those whose deadline
it passes; the latest judgement of a key counts, which withdraws a report that turned out wrong.

Records are stored as one row per key and part. A key stands for one second, so its deadlines lie within
one second as well. Only records of just that second are kept apart by their time; all earlier ones count
whatever the deadline is, and later ones never do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partgather.functions.keys import utc_second_key
from partgather.operators import decode
from partgather.sources.runs import finished_runs, new_attempt, read_runs
from partgather.sources.sinks import latest_by

REQUESTS = "key string, request struct<requested_at: timestamp, request_id: bigint, to_complete_at: int>, day string"
RECORDS = (
    "key string, message_index int, edge_at timestamp, day string, "
    "last struct<timestamp: timestamp, topic: string, partition: int, offset: bigint, to_complete_at: int>"
)


def moved(time: Column, ms: int) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + ms * 1000)


def day_of(key: Column) -> Column:
    return F.concat(F.lit("d"), F.substring(key, 1, 8)).alias("day")


def latest_requests(requests: DataFrame) -> DataFrame:
    """The last request of every key among those that ask for parts."""
    key = utc_second_key(F.col("requested_at")).alias("key")
    asked = requests.where("to_complete_at >= 1").groupBy(key).agg(F.max(F.struct("requested_at", "request_id", "to_complete_at")).alias("request"))
    return asked.select("key", "request", day_of(F.col("key")))


def records_in_time(good: DataFrame, retention_ms: int) -> DataFrame:
    """Good records up to the second of their key's deadline, one row per part; ``edge_at`` is set within it."""
    second = utc_second_key(moved(F.col("timestamp"), -retention_ms))
    in_time = good.where(F.col("key").rlike("^[0-9]{14}$") & (second <= F.col("key")))
    edge_at = F.when(second == F.col("key"), F.col("timestamp")).alias("edge_at")
    parts = in_time.groupBy("key", "message_index", edge_at).agg(F.max(F.struct("timestamp", "topic", "partition", "offset", "to_complete_at")).alias("last"))
    return parts.select("key", "message_index", "edge_at", day_of(F.col("key")), "last")


def judge(requests: DataFrame, records: DataFrame, now: int, retention_ms: int) -> DataFrame:
    """``key, deadline, declared, n_parts, abandoned`` of every request key at ``now`` (epoch microseconds)."""
    asked = requests.groupBy("key").agg(F.max("request").alias("request"))
    asked = asked.select("key", moved(F.col("request.requested_at"), retention_ms).alias("deadline"), F.col("request.to_complete_at").alias("declared"))
    counted = records.join(asked, "key").where("edge_at IS NULL OR edge_at <= deadline")
    parts = counted.groupBy("key", "message_index").agg(F.max("last").alias("last"))
    states = parts.groupBy("key").agg(F.count("*").cast("int").alias("n_parts"), F.max("last")["to_complete_at"].alias("total"))
    complete = F.coalesce(F.col("n_parts") == F.col("total"), F.lit(False))
    late = F.unix_micros("deadline") <= now
    found = asked.join(states, "key", "left")
    return found.select("key", "deadline", "declared", F.coalesce("n_parts", F.lit(0)).alias("n_parts"), (late & ~complete).alias("abandoned"))


def requests_due(requests: DataFrame, after: int, until: int, retention_ms: int) -> DataFrame:
    """Stored requests whose deadline lies between two times; only the folders of such days are read."""
    first, last = (day_of(utc_second_key(F.timestamp_micros(F.lit(t - 1000 * retention_ms)))) for t in (after, until))
    deadline = F.unix_micros("request.requested_at") + 1000 * retention_ms
    return requests.where(F.col("day").between(first, last) & (deadline > after) & (deadline <= until))


def judge_batch(requests: DataFrame, records: DataFrame, root: str, run: str, retention_ms: int) -> None:
    """Store a batch of raw requests and records and judge the keys that it bears on. A finished run stays as it is."""
    spark = requests.sparkSession
    runs = finished_runs(spark, root)
    if run in runs:
        return
    before = spark.read.parquet(f"{root}/runs/{runs[max(runs)]}").first()["now"] if runs else 0
    folder = new_attempt(run)
    good = decode.good_messages(decode.decode_records(records))
    latest_requests(requests).write.partitionBy("day").parquet(f"{root}/requests/{folder}")
    records_in_time(good, retention_ms).write.partitionBy("day").parquet(f"{root}/records/{folder}")
    now = max(before, records.agg(F.max(F.unix_micros("timestamp"))).first()[0] or 0)

    def stored(folders: list[str]) -> list[DataFrame]:
        return [read_runs(spark, root, name, folders, schema) for name, schema in (("requests", REQUESTS), ("records", RECORDS))]

    asked, arrived = stored([*runs.values(), folder])
    touched = [df.select("key", "day") for df in (*stored([folder]), requests_due(asked, before, now, retention_ms))]
    reduce(DataFrame.union, touched).distinct().write.parquet(f"{root}/touched/{folder}")
    touched = spark.read.schema("key string, day string").parquet(f"{root}/touched/{folder}")
    days = [row["day"] for row in touched.select("day").distinct().collect()]
    asked, arrived = (df.where(F.col("day").isin(days)).join(touched.select("key"), "key", "left_semi") for df in (asked, arrived))
    judged = judge(asked, arrived, now, retention_ms)
    judged.withColumn("judged_in", F.lit(run)).write.parquet(f"{root}/judged/{folder}")
    spark.range(1).select(F.lit(now).cast("long").alias("now")).write.parquet(f"{root}/runs/{folder}")


def read_abandoned(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose latest judgement says that they did not complete in time: ``key, deadline, declared, n_parts``."""
    judged = read_runs(spark, root, "judged", list(finished_runs(spark, root).values()))
    return latest_by(judged, ["key"], "judged_in").where("abandoned").select("key", "deadline", "declared", "n_parts")
