"""Corpus preparation from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
returns what it keeps, with the columns of ``documents``; the last returns the
packed pieces. ``run`` writes the result of every step as Parquet and reads it
back for the next one, so a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partgather.llm import decontaminate, lines, packing, quality, simhash
from partgather.llm.jobs import id_fold, table
from partgather.llm.text import without
from partgather.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, table(spark, data_dir, "labels").where(id_fold(5) != 0))
    return docs.where(quality.quality_score(model, F.col("text")) >= quality.ACCEPTED)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines out that nearly repeat an earlier one; documents with nothing else go."""
    deduped = lines.drop_repeated_lines(docs, removed_col="_removed_lines")
    emptied = F.col("_removed_lines").isNotNull() & (F.trim("text") == "")
    changed = F.when(F.col("_removed_lines").isNull(), F.col("n_chars")).otherwise(F.length("text"))
    return deduped.where(~emptied).withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    groups = simhash.find_near_duplicates(docs, shingle_words=3, max_bits=2)
    return without(docs, "doc_id", groups.where("doc_id != component_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, also with other numbers, names or units."""
    leaks = decontaminate.find_leaks(docs, table(spark, data_dir, "benchmark"))
    return without(docs, "doc_id", leaks.select("doc_id").distinct())


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them, with their token ids, into sequences of 2,048."""
    return packing.pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed pieces of the documents in ``data_dir``; each step's output stays under ``spark.checkpoint.dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
