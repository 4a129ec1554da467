"""Exact top-k search by inner product, with bounds from segment statistics.

A vector is cut into equal segments, of which the mean and the standard deviation are kept. From
these follows the least distance that two vectors can have, and so the most that their inner
product can be: the sum over the segments of length * (mean * mean + deviation * deviation). Bounds
are taken from one segment first, then from more and shorter ones. Only pairs whose bound reaches the
query's k-th best score so far are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partgather.llm.vectors import exact_type, in_cells, usable_vectors, whole_numbers

#: Numbers of segments, coarse to fine.
LEVELS = (1, 4, 16)
#: Queries and rows whose scores are held at a time.
BLOCK = 1024, 2048
#: Where fewer pairs than this share are left, they are compared one by one.
FEW = 1 / 16


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, times the root of its length; their products sum up to the bound."""
    parts = np.array_split(vectors, segments, axis=1)
    return np.stack([f(p, axis=1) * p.shape[1] ** 0.5 for p in parts for f in (np.mean, np.std)], axis=1).astype(np.float32)


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query number, row number and score of each query's ``k`` best rows without itself; ``ids`` are in order."""
    levels = [n for n in LEVELS if n < queries.shape[1]]
    bounds = [(segment_statistics(queries, n), segment_statistics(rows, n)) for n in levels]
    kind = exact_type(queries, rows)
    # what single precision may take off a bound
    slack = 1 + 1e-5 * np.sqrt((queries**2).sum(axis=1).max() * (rows**2).sum(axis=1).max())
    queries, rows = queries.astype(kind), rows.astype(kind)
    best = np.zeros((3, 0), np.int64)
    least = np.full(len(queries), -np.inf)
    for at in range(0, len(rows), BLOCK[1]):
        near = slice(at, at + BLOCK[1])
        maybe = np.ones((len(queries), len(rows[near])), bool)
        for of_queries, of_rows in bounds if at else ():
            maybe &= of_queries @ of_rows[near].T >= (least - slack)[:, None]
            if maybe.mean() < FEW:
                break
        if maybe.mean() < FEW:
            q, x = np.nonzero(maybe)
            scores = np.einsum("ij,ij->i", queries[q], rows[near][x])
        else:
            scores = queries @ rows[near].T
            enough = least
            if not at and len(rows) > k + 1:  # one more, as a query may meet itself
                enough = np.partition(scores, -(k + 1), axis=1)[:, -(k + 1)] if scores.shape[1] > k else least
            q, x = np.nonzero(maybe & (scores >= enough[:, None]))
            scores = scores[q, x]
        x += at
        new = np.stack([q, x, scores.astype(np.int64)])[:, (scores >= least[q]) & (ids[x] != query_ids[q])]
        best = np.concatenate([best, new], axis=1)
        best = best[:, np.lexsort((best[1], -best[2], best[0]))]
        place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
        best, last = best[:, place < k], best[:, place == k - 1]
        least[last[0]] = last[2]
    return tuple(best)


def find_nearest(queries: DataFrame, rows: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest scores for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the inner product of the vectors after each component x became floor(256 * x); ties go
    to the smaller id. A query is not compared with the row that has its own id."""

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        query_ids, ids = np.asarray(queries["id"]), np.asarray(rows["id"])
        q, x = whole_numbers(queries), whole_numbers(rows)
        blocks = [slice(i, i + BLOCK[0]) for i in range(0, len(q), BLOCK[0])]
        found = [(query_ids[b][own[0]], ids[own[1]], own[2]) for b in blocks for own in [best_products(query_ids[b], q[b], ids, x, k)]]
        return pa.table(list(map(np.concatenate, zip(*found))), ["query_id", "vec_id", "score"])

    found = in_cells(
        usable_vectors(queries, id_col, vector_col), usable_vectors(rows, id_col, vector_col), compare, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
