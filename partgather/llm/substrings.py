"""Substring deduplication: remove every byte of a long string that occurred before.

A byte goes if a string of ``length`` bytes covers it that also starts earlier
(in a smaller document, or further up in the same one). Sorting every suffix of
the corpus is avoided by bucket-pointer refinement on a sample of suffixes:

1. Buckets of 1, 2, 4 ... 32 bytes: a bucket's number is computed from the
   numbers of the two half as long buckets at this and a later offset.
2. Of the 32-byte buckets inside each string of ``length`` bytes, the one with the
   smallest number is its anchor. Equal strings have equal anchors, and
   neighbouring strings mostly share one; such a run is one row.
3. Rows are sorted by anchor, by the run's whole content (again from the numbers
   of its buckets) and by place. In a sequence of equal runs all but the first
   are repeats. Where runs share their anchor but not their content, the first
   of each kind is refined further.
4. Such a run is split into pieces of up to ``PIECE`` strings. The strings of a piece
   have all but a few bytes in common, their core; these few bytes are kept with the
   piece. Pieces are sorted by core and by these bytes, as runs are in step 3. Only
   where pieces share their core but not the bytes beside it, single strings are compared.

Each sort is range-partitioned on all its columns, so the copies of a passage,
however many, spread over partitions.

Neighbouring strings are held as one number, their ``span``: first start * length + count.

Defined results: null and empty texts lose nothing. Ids must be unique; a null id sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partgather.llm.text import stored
from partgather.session import ship_to_workers

BUCKET = 32
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Texts are numbered in parts of so many bytes, to bound a worker's memory.
PART = 1 << 20
#: Strings in a piece of a run. The bytes beside its core, one less, and a small number fit into 64 bits.
PIECE = 8
#: Up to so many runs to refine (8 bytes each) are broadcast to the texts; more are joined by a shuffle.
MAX_BROADCAST_RUNS = 1_000_000


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of the bucket that joins bucket ``a`` and the later bucket ``b``."""
    out = (a ^ (a >> np.uint64(31))) * MIX + b
    out ^= out >> np.uint64(29)
    return out * np.uint64(0xBF58476D1CE4E5B9)


def bucket_numbers(text: np.ndarray) -> np.ndarray:
    """Number of the 32-byte bucket at every offset, by doubling."""
    numbers, width = text.astype(np.uint64) + np.uint64(1), 1
    while width < BUCKET:
        numbers = combine(numbers[:-width], numbers[width:])
        width *= 2
    return numbers


def span_numbers(buckets: np.ndarray, start: np.ndarray, size: np.ndarray, most: int) -> np.ndarray:
    """Number of the string of ``size`` (up to ``most``) bytes at each start, from buckets that cover it from both ends."""
    number = size.astype(np.uint64)
    for k in range(-(-most // (2 * BUCKET))):
        number = combine(number, buckets[start + np.minimum(BUCKET * k, size - BUCKET)])
        number = combine(number, buckets[start + np.maximum(size - BUCKET * (k + 1), 0)])
    return number


def anchored_runs(text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, content number, first start and count of each run of strings that share an anchor."""
    buckets = bucket_numbers(text)
    least, reach, width = buckets, length - BUCKET + 1, 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[: len(least) - (reach - width)], least[reach - width :])
    # A run ends where another value is least, or where the leftmost place of that value falls behind.
    first = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (buckets[: len(least) - 1] == least[:-1])))
    n = np.diff(np.append(first, len(least)))
    return least[first], span_numbers(buckets, first, n + length - 1, 2 * length - BUCKET), first, n


def beside(text: np.ndarray, at: np.ndarray, step: int, size: np.ndarray, highest: np.ndarray) -> np.ndarray:
    """The ``size`` bytes from each place on, in steps of 1 or -1, as one number from its lowest byte up; its highest byte is given."""
    nth = np.arange(PIECE - 1)
    inside = nth < size[:, None]
    cells = np.zeros((len(at), 8), dtype=np.uint8)
    cells[:, : PIECE - 1] = np.where(inside, text[np.where(inside, at[:, None] + step * nth, 0)], 0)
    cells[:, 7] = highest
    return cells.view("<u8")[:, 0]


def run_pieces(text: np.ndarray, first: np.ndarray, n: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Core number, bytes to its left and right, first start and count of each piece of the given runs.

    A string of a piece has ``k`` bytes before the core, the same for equal strings. The least and the
    largest ``k`` are the highest bytes of the numbers for left and right."""
    buckets, reach = bucket_numbers(text), length - BUCKET + 1
    place = first + np.argmin(buckets[first[:, None] + np.arange(reach)], axis=1)
    width = min(PIECE, reach)
    # Places of the anchor in a run's strings, and the pieces that these fall into.
    most, fewest = place - first, place - first - n + 1
    count = most // width - fewest // width + 1
    run = np.repeat(np.arange(len(first)), count)
    base = (fewest[run] // width + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)) * width
    least, largest = np.maximum(fewest[run] - base, 0), np.minimum(most[run] - base, width - 1)
    core, size = place[run] - base, length - width + 1
    number = span_numbers(buckets, core, np.full(len(core), size), size)
    left = beside(text, core - 1, -1, largest, least)
    right = beside(text, core + size, 1, width - 1 - least, largest)
    return number, left, right, core - largest, largest - least + 1


def parts(text: str | None, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Offset and bytes of overlapping parts that hold every string of ``length`` bytes once."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    for offset in range(0, max(len(data) - length + 1, 0), PART):
        yield offset, data[offset : offset + PART + length - 1]


def find_runs(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Anchored runs of the texts in ``id`` and ``text``."""
    for b in batches:
        columns: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 4]
        for row, text in enumerate(b["text"]):
            for offset, data in parts(text, length):
                anchor, content, start, n = anchored_runs(data, length)
                columns.append((anchor.view(np.int64), content.view(np.int64), np.full(len(n), row), (start + offset) * length + n))
        anchor, content, row, span = map(np.concatenate, zip(*columns))
        ids = b["id"].to_numpy()[row]
        yield pd.DataFrame({"anchor": anchor, "content": content, "id": ids, "span": span})


def find_pieces(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Pieces of the runs in ``spans`` of each text."""
    for b in batches:
        columns: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.uint64),) * 3 + (np.zeros(0, np.int64),) * 2]
        for row, (text, spans) in enumerate(zip(b["text"], b["spans"])):
            first, count = np.divmod(spans, length)
            for offset, data in parts(text, length):
                own = (first >= offset) & (first < offset + PART)
                core, left, right, start, n = run_pieces(data, first[own] - offset, count[own], length)
                columns.append((core, left, right, np.full(len(n), row), (start + offset) * length + n))
        core, left, right, row, span = map(np.concatenate, zip(*columns))
        numbers = {"anchor": core.view(np.int64), "left": left.view(np.int64), "right": right.view(np.int64)}
        yield pd.DataFrame(numbers | {"id": b["id"].to_numpy()[row], "span": span})


def mark_runs(batches: Iterator[pd.DataFrame], content: list[str]) -> Iterator[pd.DataFrame]:
    """Of sorted runs, keep those that repeat the one before, and those to refine because their anchor
    has several contents, or may have them beyond the edge of this partition."""
    held, at_edge = None, True
    for b in chain(batches, [None]):
        rows = held if b is None else pd.concat([held, b], ignore_index=True)
        if rows is None or rows.empty:
            continue
        anchor, contents = rows["anchor"].to_numpy(), rows[content].to_numpy()
        same = anchor[1:] == anchor[:-1]
        repeat = np.append(False, same & (contents[1:] == contents[:-1]).all(axis=1))
        group = np.append(0, np.cumsum(~same))
        several = np.bincount(group, ~repeat) > 1
        several[0] |= at_edge
        several[-1] |= b is None
        open_group = (group == group[-1]) & (b is not None)
        yield rows.assign(repeat=repeat)[repeat | (several[group] & ~open_group)]
        held, at_edge = rows[open_group & ~repeat], at_edge and group[-1] == 0


def marked(runs: DataFrame, content: list[str], name: str) -> DataFrame:
    """``runs`` sorted by anchor, content and place, as far as :func:`mark_runs` keeps them, with its mark ``repeat``."""
    order = ["anchor", *content, "id", "span"]
    schema = T.StructType([*runs.schema.fields, T.StructField("repeat", T.BooleanType())])
    runs = runs.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(runs.mapInPandas(lambda b: mark_runs(b, content), schema), name)


def single_strings(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Every string of the given pieces, each kind with its own anchor."""
    width = min(PIECE, length - BUCKET + 1)
    for b in batches:
        rows = b.loc[b.index.repeat(b["span"] % length)]
        left, right = (rows[c].to_numpy().view(np.uint64) for c in ("left", "right"))
        nth = rows.groupby(level=0).cumcount().to_numpy()
        before = (right >> np.uint64(56)) - nth.astype(np.uint64)

        def nearest(number: np.ndarray, size: np.ndarray) -> np.ndarray:
            return number & ((np.uint64(1) << np.uint64(8) * size) - np.uint64(1))

        number = combine(nearest(left, before) | before << np.uint64(56), nearest(right, np.uint64(width - 1) - before))
        anchor = combine(rows["anchor"].to_numpy().view(np.uint64), number)
        span = (rows["span"] // length + nth) * length + 1
        yield pd.DataFrame({"anchor": anchor.view(np.int64), "content": number.view(np.int64), "id": rows["id"], "span": span})


def cut_out(texts: pd.Series, spans: pd.Series, length: int) -> pd.DataFrame:
    """Sizes before and after, and what is left without the strings in ``spans``."""
    rows = []
    for text, own in zip(texts, spans):
        data = np.frombuffer((text or "").encode(), np.uint8)
        gone = np.zeros(len(data) + 1, dtype=np.int64)
        if own is not None and len(own):
            start, n = np.divmod(own, length)
            gone += np.bincount(start, minlength=len(gone)) - np.bincount(start + n + length - 1, minlength=len(gone))
        gone = np.cumsum(gone)[:-1] > 0
        n_spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
        rows.append((len(data), int(gone.sum()), n_spans, data[~gone].tobytes()))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated_strings(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and
    ``kept``, the bytes that are left. ``length`` is at least 32 bytes."""
    if length < BUCKET:
        raise ValueError(f"length must be at least {BUCKET}")
    ship_to_workers(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    held = f"id {docs.schema[id_col].dataType.simpleString()}, span long"

    runs = texts.mapInPandas(lambda b: find_runs(b, length), f"anchor long, content long, {held}")
    runs = marked(runs, ["content"], "marked-runs")

    refined = runs.where("not repeat")
    few = refined.count() <= MAX_BROADCAST_RUNS
    unsure = refined.groupBy(F.col("id").alias("own")).agg(F.collect_list("span").alias("spans"))
    unsure = F.broadcast(unsure) if few else unsure
    unsure = texts.join(unsure, F.col("id").eqNullSafe(F.col("own"))).select("id", "text", "spans")
    pieces = unsure.mapInPandas(lambda b: find_pieces(b, length), f"anchor long, left long, right long, {held}")
    pieces = marked(pieces, ["left", "right"], "marked-pieces")

    strings = pieces.where("not repeat").mapInPandas(lambda b: single_strings(b, length), f"anchor long, content long, {held}")
    strings = marked(strings, ["content"], "marked-strings")

    # What is still in doubt are the few strings at the edges of partitions.
    place, edges = F.struct("id", "span"), strings.where("not repeat")
    firsts = edges.groupBy("anchor", "content").agg(F.min(place).alias("first"))
    later = edges.join(firsts, ["anchor", "content"]).where(place != F.col("first")).select("id", "span")

    repeats = reduce(DataFrame.union, (found.where("repeat").select("id", "span") for found in (runs, pieces, strings)), later)
    spans = repeats.groupBy(F.col("id").alias("own")).agg(F.collect_list("span").alias("spans"))

    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return cut_out(text, spans, length)

    left = F.pandas_udf(cut, "n_bytes long, n_removed long, n_spans long, kept binary")
    joined = texts.join(spans, F.col("id").eqNullSafe(F.col("own")), "left")
    return joined.select(F.col("id").alias("doc_id"), left("text", "spans").alias("left")).select("doc_id", "left.*")
