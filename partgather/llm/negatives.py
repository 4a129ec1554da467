"""Hard negatives for contrastive training, found by a vertical scan of the vectors.

Vectors are held by dimension. An anchor reads the dimensions in the order of its own components,
largest first. After some of them, the rest can add no more to a row's score than each dimension's
minimum and maximum allow, which bounds the score from both sides. A bitmap of candidates shrinks by
these bounds until only rows are left that can be among the first of a wanted window of scores.

The scan runs twice: over the rows of the anchor's own label for its positives (a window without
ends), then over all others for the windows that the positives' scores set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partgather.llm.text import stored
from partgather.llm.vectors import exact_type, in_cells, usable_vectors, whole_numbers

#: Dimensions that are read between two looks at the bounds.
STEP = 8
#: Candidates are copied together once fewer than this share are left.
WORTHWHILE = 0.7


def first_within(anchor: np.ndarray, columns: np.ndarray, ends: np.ndarray, windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For every window (lowest and highest score), the numbers and scores of the first ``k`` rows in it.

    ``columns`` has a line for every dimension, ``ends`` the minimum and maximum of each. Higher scores
    come first, then smaller row numbers."""
    order = np.argsort(-abs(anchor), kind="stable")
    added = np.sort(anchor[order] * ends[:, order].astype(float), axis=0)
    # the least and the most that the dimensions from each place on can add
    rest = np.concatenate([np.cumsum(added[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1))], axis=1)
    anchor = anchor.astype(columns.dtype)
    rows, scores = np.arange(columns.shape[1]), np.zeros(columns.shape[1], columns.dtype)
    for at in range(0, len(order), STEP):
        own = order[at : at + STEP]
        scores = scores + anchor[own] @ (columns[own] if len(rows) == columns.shape[1] else columns[own[:, None], rows])
        if columns.dtype == np.int64:  # such sums can be too large for exact bounds
            continue
        least, most = rest[:, min(at + STEP, len(order))]
        maybe = np.zeros(len(rows), bool)
        for low, high in windows:
            sure = scores[(scores + least >= low) & (scores + most <= high)]
            if len(sure) > k:  # rows that cannot reach the k-th of these are not wanted
                low = max(low, np.partition(sure, len(sure) - k)[-k] + least)
            maybe |= (scores + most >= low) & (scores + least <= high)
        if maybe.mean() < WORTHWHILE:
            rows, scores = rows[maybe], scores[maybe]
            if not len(rows):
                break
    found = []
    for low, high in windows:
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        if len(inside) > 4 * k:
            inside = inside[scores[inside] >= np.partition(scores[inside], len(inside) - k)[-k]]
        inside = inside[np.lexsort((rows[inside], -scores[inside]))][:k]
        found.append((rows[inside], scores[inside]))
    return found


def scan(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``anchor_id``, ``window``, ``row_id``, ``score``, ``rank``: the first ``k`` rows in each window of an anchor.

    ``anchors`` has an array ``windows`` of structs ``window`` (a number), ``low`` and ``high``. Either the
    rows of the anchor's label are searched or all others."""

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels = np.asarray(rows["id"]), np.asarray(rows["label"])
        a, x = whole_numbers(anchors), whole_numbers(rows)
        x = x.astype(exact_type(a, x))
        anchor_ids, anchor_labels = np.asarray(anchors["id"]), np.asarray(anchors["label"])
        out = [np.zeros((4, 0), np.int64)]
        for label in np.unique(anchor_labels):
            wanted = np.flatnonzero((labels == label) == same_label)
            if not len(wanted):
                continue
            columns, own_ids = np.ascontiguousarray(x[wanted].T), ids[wanted]
            ends = np.stack([columns.min(axis=1), columns.max(axis=1)])
            for i in np.flatnonzero(anchor_labels == label):
                names, *limits = zip(*((w["window"], w["low"], w["high"]) for w in anchors["windows"][i].as_py()))
                # one more of the anchor's own label, as it meets itself there
                for name, (found, scores) in zip(names, first_within(a[i], columns, ends, np.array(limits).T, k + same_label)):
                    other = own_ids[found] != anchor_ids[i]
                    n = np.count_nonzero(other)
                    out.append(np.stack([np.full(n, anchor_ids[i]), np.full(n, name), own_ids[found][other], scores[other].astype(np.int64)]))
        return pa.table(list(np.concatenate(out, axis=1)), ["anchor_id", "window", "row_id", "score"])

    found = in_cells(anchors, rows, compare, "anchor_id long, window long, row_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(
    anchors: DataFrame,
    rows: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    share_pct: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    The score is the inner product of the vectors after each component x became floor(256 * x). An anchor's
    positives are the first other rows of its label. For each of them, its negatives are the first rows of other
    labels whose score is between the shares ``share_pct`` of the positive's. Higher scores come first, then
    smaller ids. Rows without a label take no part, nor do positives without such rows."""
    anchors, rows = (usable_vectors(df, id_col, vector_col, label_col) for df in (anchors, rows))

    def window(name: Column, low: Column, high: Column) -> Column:
        return F.struct(name.cast("long").alias("window"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    def hundredth(x: Column) -> Column:
        return F.call_function("div", x - F.pmod(x, F.lit(100)), F.lit(100))

    everything = F.array(window(F.lit(0), F.lit(-(2**62)), F.lit(2**62)))
    best = stored(scan(anchors.withColumn("windows", everything), rows, True, positives), "positives")
    best = best.select("anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"))
    lowest, highest = share_pct
    score = F.col("positive_score")
    wanted = window(score, -hundredth(-lowest * score), hundredth(highest * score))
    wanted = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set(wanted).alias("windows"))
    found = scan(anchors.join(wanted, "id"), rows, False, negatives)
    found = found.select("anchor_id", F.col("window").alias("positive_score"), "rank", F.col("row_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return best.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
