"""Best-fit packing of tokenised documents into training sequences of fixed capacity.

A document longer than the capacity is cut into a first piece that takes the
remainder and full pieces after it; all others stay whole. How many pieces
have each length is a histogram of at most ``capacity`` entries, however many
documents there are, so the packing itself is planned on that histogram:

1. Pieces over a third of the capacity are matched greedily, the longest with
   the longest partner that fits, at most two to a sequence.
2. The rest go, longest first, into the smallest gap that holds them.

The plan says which sequences and offsets the k-th piece of each length takes.
Spark numbers the pieces of each length and looks their places up.

Defined results: a null or empty text is just the separator token; equal
documents are packed one by one; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partgather.session import checkpoint_root, ship_to_workers

WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A tokenizer keeps no longer words and forgets all beyond so many, to bound a worker's memory.
LONGEST_CACHED_WORD, MAX_CACHED_WORDS = 64, 1_000_000


class WordTokens(dict):
    """Token ids of a word with its leading space, as little-endian 32-bit integers, encoded once."""

    def __init__(self, rank_file: str):
        import base64

        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=WORD_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.full_file, self.full, self.added = os.path.splitext(rank_file)[0] + ".json", None, []
        if os.path.exists(self.full_file):
            with open(self.full_file, encoding="utf-8") as full:
                self.added = [token["content"] for token in json.load(full)["added_tokens"]]

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(word) <= LONGEST_CACHED_WORD:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def document(self, text: str) -> bytes:
        """Ids of a whole text. Texts that hold an added token go to the full tokenizer. No other token reaches over a space that follows a visible character,
        so such texts are encoded word by word; texts with other spacing are encoded at once."""
        if any(token in text for token in self.added):
            if self.full is None:
                from tokenizers import Tokenizer

                self.full = Tokenizer.from_file(self.full_file)
            return np.array(self.full.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if re.search(r"^ |\s ", text):
            return self.encode(text)
        first, *words = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_tokens(rank_file: str) -> WordTokens:
    return WordTokens(rank_file)


def cut(n_tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of each piece; the first one takes what full pieces leave over."""
    start, length = 0, n_tokens % capacity or capacity
    while start < n_tokens:
        yield start, length
        start, length = start + length, capacity


def plan_packing(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length.

    A row gives ``n`` consecutive pieces of one length, from number ``first`` on, to the
    sequences from ``sequence`` on, ``each`` of them per sequence, starting at ``offset``.
    """
    left = {length: n for length, n in counts.items() if n}
    placed: dict[int, int] = defaultdict(int)
    rows: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sizes: list[int] = []
    n_sequences = 0

    def put(length: int, sequence: int, n: int, each: int, offset: int) -> None:
        rows.append((length, placed[length], n, sequence, each, offset))
        placed[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if not gaps[gap]:
                heapq.heappush(sizes, gap)
            gaps[gap].append((sequence, n))

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((p for p in large if p <= capacity - length and left[p] > (p == length)), None)
            if partner is None:
                n = left[length]
                put(length, n_sequences, n, 1, 0)
                leave(capacity - length, n_sequences, n)
            elif partner == length:
                n = left[length] // 2
                put(length, n_sequences, 2 * n, 2, 0)
                leave(capacity - 2 * length, n_sequences, n)
            else:
                n = min(left[length], left[partner])
                put(length, n_sequences, n, 1, 0)
                put(partner, n_sequences, n, 1, length)
                leave(capacity - length - partner, n_sequences, n)
            n_sequences += n

    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        too_small = []
        while left[length]:
            while sizes and sizes[0] < length:
                too_small.append(heapq.heappop(sizes))
            if sizes:
                gap = sizes[0]
                sequence, n = gaps[gap].pop()
                if not gaps[gap]:
                    heapq.heappop(sizes)
            else:
                gap, sequence = capacity, n_sequences
                n = -(-left[length] // (capacity // length))
                n_sequences += n
            each = gap // length
            full = min(n, left[length] // each)
            if full:
                put(length, sequence, full * each, each, capacity - gap)
                leave(gap - each * length, sequence, full)
            rest = left[length] if full < n else 0
            if rest:
                put(length, sequence + full, rest, rest, capacity - gap)
                leave(gap - rest * length, sequence + full, 1)
            leave(gap, sequence + full + bool(rest), n - full - bool(rest))
        for gap in too_small:
            heapq.heappush(sizes, gap)
    return pd.DataFrame(rows, columns=["length", "first", "n", "sequence", "each", "offset"], dtype="int64")


def pack_documents(
    docs: DataFrame,
    rank_file: str | None = None,
    capacity: int = 2048,
    separator: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """One row per piece: where its tokens lie in their document and in which sequence they go.

    ``rank_file`` holds a byte-level BPE vocabulary as ranks and must be readable on every
    worker; by default it is ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR`` names.
    Added tokens such as ``<|endoftext|>`` are those of the tokenizer file beside it that ends in ``.json``.
    ``keep_ids`` adds the token ids themselves as ``ids``.
    """
    spark = docs.sparkSession
    ship_to_workers(spark)
    checkpoint_root(spark)
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    end = np.array([separator], dtype="<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "chunk", "number"] + ["ids"] * keep_ids

    def pieces(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, seen, tokens = TaskContext.get().partitionId(), defaultdict(int), word_tokens(path)
        for b in batches:
            rows = []
            for doc_id, text in zip(b["id"], b["text"]):
                ids = tokens.document(text or "") + end
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    own = ids[4 * start : 4 * (start + length)]
                    row = (doc_id, piece, start, length, zlib.crc32(own), chunk, seen[length])
                    rows.append(row + (np.frombuffer(own, "<u4").astype("int32"),) * keep_ids)
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=names)

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, chunk int, number long"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    cut_up = texts.mapInPandas(pieces, schema + ", ids array<int>" * keep_ids).checkpoint()

    # Pieces are numbered within their chunk; the chunks' counts carry the numbers on.
    counts = cut_up.groupBy("length", "chunk").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = {length: p.to_numpy() for length, p in plan_packing(histogram, capacity).groupby("length")}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), dtype=np.int64)
        lengths, numbers = length.to_numpy(), number.to_numpy()
        order = np.argsort(lengths, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            if len(own):
                rows = plan[lengths[own[0]]]
                _, first, _, sequence, each, offset = rows[np.searchsorted(rows[:, 1], numbers[own], side="right") - 1].T
                nth = numbers[own] - first
                out[own] = np.column_stack([sequence + nth // each, offset + nth % each * lengths[own]])
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = cut_up.join(bases, ["length", "chunk"]).withColumn("place", place("length", F.col("number") + F.col("base")))
    return placed.select(*[n for n in names if n not in ("chunk", "number")], "place.*")
