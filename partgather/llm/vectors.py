"""Comparing a set of query vectors with all vectors, cell by cell.

Queries and rows are dealt over a grid by hashes of their ids. A cell holds a bounded number of
either, so that no task grows with the input, and every query meets every row in exactly one cell.
What is shuffled stays in a fixed proportion to the products that are computed from it.

Defined results: a vector takes part if it and its id are not null and all its components are finite
numbers (below 2**54 in size). Vectors meet those of their own length only. Of rows that share an id,
the one that comes first when vectors, then labels are put in order counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partgather.session import ship_to_workers

#: Most rows, and most queries, of one cell, on average.
CELL = 1 << 16
#: No more parts than needed to give every core a few, unless cells would be too large.
TASKS_PER_CORE = 2


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str | None = None) -> DataFrame:
    """``id``, ``vector`` and ``label`` (0 unless given) of the rows that take part."""
    label = F.col(label_col) if label_col else F.lit(0)
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), label.cast("long").alias("label"))
    return rows.where("id IS NOT NULL AND label IS NOT NULL").where(F.forall("vector", lambda x: F.abs(x) < 2.0**54))


def in_cells(queries: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``compare(queries, rows)`` returns for every cell; both tables have a column ``id``."""
    spark = rows.sparkSession
    ship_to_workers(spark)
    n_rows, n_queries = rows.count(), queries.count()
    parts = max(-(-n_rows // CELL), min(-(-n_rows // 1024), TASKS_PER_CORE * spark.sparkContext.defaultParallelism), 1)
    blocks = max(-(-n_queries // CELL), 1)

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.select("*", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    def cell(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [compare(q, x) for q, x in by_length(queries, rows)]
        return pa.concat_tables(found) if found else empty

    empty = pa.table({f.split()[0]: pa.array([], pa.int64()) for f in schema.split(", ")})
    one = dealt(queries, "block", blocks, "part", parts).groupBy("part", "block")
    return one.cogroup(dealt(rows, "part", parts, "block", blocks).groupBy("part", "block")).applyInArrow(cell, schema)


def by_length(queries: pa.Table, rows: pa.Table) -> Iterator[tuple[pa.Table, pa.Table]]:
    """The two tables of a cell, split by the length of the vectors."""
    lengths = [np.asarray(pc.list_value_length(t["vector"])) for t in (queries, rows)]
    for n in np.intersect1d(*lengths):
        yield tuple(once(t.filter(pa.array(own == n))) for t, own in zip((queries, rows), lengths))


def once(table: pa.Table) -> pa.Table:
    """The rows in the order of their ids, one of each."""
    ids = np.asarray(table["id"])
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        vectors, labels = table["vector"].to_pylist(), table["label"].to_pylist()
        order = np.array(sorted(range(len(ids)), key=lambda i: (ids[i], vectors[i], labels[i])))
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
    return table.take(pa.array(order))


def whole_numbers(table: pa.Table) -> np.ndarray:
    """The vectors as rows of a matrix, each component turned into floor(256 * x)."""
    flat = np.asarray(table["vector"].combine_chunks().flatten()).astype(np.float64)
    return np.floor(256 * flat).reshape(len(table), -1)


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """Fastest type in which no sum of products of a row of ``a`` and one of ``b`` is rounded."""
    most = np.sqrt((a * a).sum(axis=1).max(initial=0) * (b * b).sum(axis=1).max(initial=0))
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
