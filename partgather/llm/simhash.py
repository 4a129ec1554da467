"""Near-duplicate documents by SimHash, searched in a tree of vantage points.

A document's fingerprint holds the majority of each bit over the hashes of its
word shingles. The tree has one level per block of four bits: a node splits its
fingerprints by their Hamming distance, within the block, from a fixed vantage
point. The distances of two fingerprints that differ in ``r`` bits can differ
by ``r`` in all, summed over the levels, so a fingerprint is also taken to the
leaves within half of that, where it meets every partner; all other branches
are pruned. Leaves are keys of a join, which Spark distributes.

Equal fingerprints are searched once, so a fingerprint has at most as many
links as there are bit patterns within reach, however many copies there are.

Defined results: null and empty texts have fingerprint zero and are linked like
any other. Rows that share an id are one document; a null id joins no group by itself.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from partgather.llm.components import component_roots
from partgather.session import checkpoint_root, ship_to_workers

VANTAGE_POINT = 0x5A3C96E10F87D2B4
LEVELS, BLOCK_BITS = 16, 4
#: Hashes whose bits are counted at a time.
SLICE = 1 << 16


def simhash(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """64-bit fingerprint of the whole text, with A-Z lower-cased and split at ASCII white space."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    n = len(words) - width + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), ">u8", n).view(np.uint8).reshape(n, 8)
    ones = sum(np.unpackbits(hashes[i : i + SLICE], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, n, SLICE))
    return int.from_bytes(np.packbits(2 * ones > n).tobytes())


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint's 64 bits as a (signed) long."""

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return F.pandas_udf(of, "long")(text)


def leaves(fingerprint: Column, max_bits: int) -> Column:
    """The fingerprint's leaf and those it reaches within half of ``max_bits``, each a path of distances."""
    away = fingerprint.bitwiseXOR(F.lit(VANTAGE_POINT))
    block = (1 << BLOCK_BITS) - 1
    rings = [F.bit_count(F.shiftright(away, BLOCK_BITS * k).bitwiseAND(F.lit(block))).cast("long") for k in range(LEVELS)]
    reached = F.array(sum(F.shiftleft(ring, BLOCK_BITS * k) for k, ring in enumerate(rings)))
    moves = F.array(*(F.lit(sign << BLOCK_BITS * k) for k in range(LEVELS) for sign in (1, -1)), F.lit(0))
    for _ in range((max_bits + 1) // 2):
        reached = F.array_distinct(F.flatten(F.transform(reached, lambda leaf: F.transform(moves, lambda move: leaf + move))))
    return reached


def near_links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of ``first_id`` whose fingerprints, ``bits``, differ in at most ``max_bits`` bits.

    Each fingerprint is in dozens of leaves, which the planner's size estimate leaves out. The hint keeps it
    from sending them all through the driver as a small table."""
    placed = classes.select("bits", "first_id", F.explode(leaves(F.col("bits"), max_bits)).alias("leaf"))
    one, other = placed.alias("one"), placed.hint("merge").alias("other")
    near = (F.col("one.bits") < F.col("other.bits")) & (
        F.bit_count(F.col("one.bits").bitwiseXOR(F.col("other.bits"))) <= max_bits
    )
    return one.join(other, (F.col("one.leaf") == F.col("other.leaf")) & near).select("one.first_id", "other.first_id")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id
    it is linked to by steps of at most ``max_bits`` differing bits."""
    spark = docs.sparkSession
    ship_to_workers(spark)
    checkpoint_root(spark)
    prints = docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("bits")).checkpoint()
    classes = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = component_roots(near_links(classes, max_bits)).withColumnRenamed("node", "first_id")
    groups = classes.join(roots, "first_id", "left").select("bits", F.coalesce("root", "first_id").alias("component_id"))
    digits = F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint")
    return prints.join(groups, "bits").select("doc_id", digits, "component_id")
