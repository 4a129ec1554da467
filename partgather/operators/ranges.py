"""Expanding a count N into the rows 1..N.

``explode(sequence(1, N))`` builds the whole array for one row inside one
task, so one very large N would produce all of its rows in a single task.
Numbers are therefore expanded in two steps: first into blocks of at most
``block`` numbers, which are redistributed, then each block into its numbers.
Rows stay whole; only the work is spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096


def explode_range(
    df: DataFrame, n_col: str, out_col: str, block: int = DEFAULT_BLOCK, spread_by: str | None = None
) -> DataFrame:
    """One output row per input row and ``out_col`` in ``1..n_col``; rows with
    ``n_col`` null or below 1 give none. Other columns repeat on every row.
    Blocks are redistributed by (block number, ``spread_by``), which defaults
    to the frame's first column (an identifier of the row)."""
    n = F.col(n_col)
    blocks = df.where(n >= 1).withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / F.lit(block)).cast("int")))
    )
    # Blocks of one large N land in different tasks before they are expanded.
    blocks = blocks.repartition(F.col("_block"), F.col(spread_by or df.columns[0]))
    lo = F.col("_block") * F.lit(block) + 1
    hi = F.least(n, lo + F.lit(block - 1))
    return blocks.withColumn(out_col, F.explode(F.sequence(lo.cast("int"), hi.cast("int")))).drop("_block")
