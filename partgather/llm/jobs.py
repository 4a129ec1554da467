"""Jobs over the text tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partgather.llm import (
    decontaminate,
    exact,
    language,
    lines,
    nearest,
    negatives,
    packing,
    pages,
    phrases,
    quality,
    secrets,
    simhash,
    substrings,
)
from partgather.session import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def id_fold(n: int):
    """Fold of a document: CRC-32 of its id as text, modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from training."""
    docs = table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, table(spark, data_dir, "labels").where(id_fold(5) != 0))
    scored = docs.select("doc_id", (id_fold(5) == 0).alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPTED).cast("int"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document's tokens in as few sequences of 2,048 tokens as possible."""
    return packing.pack_documents(table(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out from training."""
    docs = table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(id_fold(4) != 2))
    named = docs.select("doc_id", (id_fold(4) == 2).alias("held_out"), language.identify_language(model, F.col("text")).alias("found"))
    return named.select("doc_id", "held_out", "found.*")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = pages.extract_pages(table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, their positions, and a digest of these."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"))
    written = F.transform("findings", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"]))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = found.select("doc_id", *map(count, ("assign", "access", "hex")), F.array_join(written, ",").alias("spans"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans")


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which one of them stays."""
    found = exact.find_copies(table(spark, data_dir, "documents"))
    kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return found.select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.find_near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one, and the numbers of those lines."""
    deduped = lines.drop_repeated_lines(table(spark, data_dir, "documents"))
    return deduped.select("doc_id", "text", F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, also with other numbers, names or units."""
    return decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def dedup_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without the 100-byte strings that occurred before."""
    left = substrings.drop_repeated_strings(table(spark, data_dir, "documents"), length=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def search_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by inner product."""
    rows = table(spark, data_dir, "embeddings")
    return nearest.find_nearest(rows.where("vec_id % 50 = 0"), rows, k=5)


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, after every seventh label was moved on by one to stand for label noise."""
    rows = table(spark, data_dir, "embeddings")
    rows = rows.withColumn("label", F.expr("if(vec_id % 7 = 0, (label + 1) % 10, label)"))
    return negatives.mine_hard_negatives(rows.where("vec_id % 50 = 0"), rows)


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return phrases.find_collocations(table(spark, data_dir, "documents"))
