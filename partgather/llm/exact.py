"""Exact deduplication by sorting whole texts.

Texts are range-partitioned between sampled splitters and sorted, so that equal
texts become neighbours and are compared in full. The splitters use the first
characters and a hash of a text, which keeps the sample small, and a slice
number, which lets one text's copies spread over many partitions. Each run of
neighbours passes one row on, and the runs of a text are joined by its SHA-256.

Defined results: texts are equal when identical after lower-casing A-Z; null
equals empty. The row with the largest id stays. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partgather.llm.text import ascii_lower
from partgather.session import checkpoint_root


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, the ``keep_id`` of its text, ``group_size`` and ``text_sha256``."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).alias("doc_id"), ascii_lower(F.col(text_col)).alias("content"))
    place = [F.substring("content", 1, 32).alias("head"), F.xxhash64("content").alias("hash")]
    keyed = texts.select("*", *place, F.pmod(F.xxhash64("doc_id"), F.lit(slices)).alias("slice"))
    ranged = keyed.repartitionByRange("head", "hash", "slice")

    run = Window.partitionBy("head", "hash", "slice", "content")
    runs = ranged.select(
        "doc_id",
        F.sha2("content", 256).alias("text_sha256"),
        F.row_number().over(run.orderBy(F.desc("doc_id"))).alias("nth"),
        F.count("*").over(run).alias("copies"),
    ).checkpoint()
    groups = runs.where("nth = 1").groupBy("text_sha256")
    groups = groups.agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return runs.join(groups, "text_sha256").select("doc_id", "keep_id", "group_size", "text_sha256")
