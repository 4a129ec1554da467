"""Collocations: phrases whose words occur together far more often than apart.

Every word position yields one window: the word and the next three of its piece, padded
at the piece's end. Only these longest windows are counted. One ROLLUP over their columns
then sums them into the counts of all shorter phrases, so texts are not taken apart anew
for each phrase length. Windows are cut before the first two neighbours that are too rare
together to be in any candidate, by a bitmap of fixed size that may let some rare ones
through; that leaves few different windows to shuffle.

Tasks count windows of numbers, not of words. Common words have small numbers from a list of
fixed size, which every task gets; all others are numbered by a 64-bit hash. The number of a
word depends on its language, so a window needs no language column.

Defined results: a null text is empty, a null language is ``und``. Rows are counted as they
are, copies included. Two rarer words of equal hash would be taken for one; among a hundred
million different words the odds of any such pair are under one in a thousand.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from partgather.llm.text import stored
from partgather.session import ship_to_workers

LONGEST = 4
COLUMNS = [f"w{i}" for i in range(1, LONGEST + 1)]
#: Words with small numbers: at most so many, of at most so many bytes each.
COMMON, COMMON_BYTES = 1 << 18, 48
#: Bits of the map of frequent pairs.
PAIR_BITS = 1 << 26
#: Bytes of text that a task takes apart at a time, whole texts at least.
SLICE_BYTES = 1 << 21

PIECE_END, BLANK = b"\n", b" "
NORMAL = bytes.maketrans(string.ascii_uppercase.encode() + b".,;:!?\x0b\x0c\r\t", string.ascii_lowercase.encode() + PIECE_END * 9 + BLANK)


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, lower-cased in A-Z, and the number of each one's piece."""
    data = np.frombuffer(PIECE_END.join(texts).translate(NORMAL), np.uint8)
    ends = data == PIECE_END[0]
    inside = ~(ends | (data == BLANK[0]))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(stops - starts)])
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return words, np.cumsum(ends, dtype=np.int32)[starts]


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """``split_words`` of bounded runs of texts in one language."""
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for lang in batch["lang"].unique().to_pylist():
            run, size = [], 0
            for text in texts.filter(pc.equal(batch["lang"], lang)):
                run.append(text.as_py())
                size += len(run[-1])
                if size >= SLICE_BYTES:
                    yield lang, *split_words(run)
                    run, size = [], 0
            yield lang, *split_words(run)


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``f``: how often each word occurs in the texts of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, _ in by_language(batches):
            found = words.value_counts()
            langs = pa.array([lang]).take(pa.array(np.zeros(len(found), np.int32)))
            yield pa.record_batch([langs, found.field("values").cast(pa.string()), found.field("counts")], ["lang", "word", "f"])

    counts = docs.mapInArrow(count, "lang string, word string, f long")
    return counts.groupBy("lang", "word").agg(F.sum("f").alias("f"))


def hashed_number() -> Column:
    """Number of a word outside the common ones: negative, from its hash seeded by its language's."""
    return -F.shiftrightunsigned(F.xxhash64("lang", "word"), 1) - 1


def numbered_words(batches: Iterator[pa.RecordBatch], common: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For bounded runs of texts: each word's place in a list of different words, from 1, followed by
    ``LONGEST`` zeros; a word past the end of another's piece counts as 0. Then these words' numbers."""
    for lang, words, pieces in by_language(batches):
        if not len(words):
            continue
        coded = words.dictionary_encode()
        own = common.filter(pc.equal(common["lang"], lang))
        at = pc.index_in(coded.dictionary, own["word"].combine_chunks().cast(words.type))
        number = own["number"].combine_chunks().take(at).fill_null(0).to_numpy(zero_copy_only=False).copy()
        rest = np.flatnonzero(number == 0)
        seed = xxh64_intdigest(lang.encode(), 42)
        hashes = (xxh64_intdigest(w.as_py(), seed) >> 1 for w in coded.dictionary.cast(pa.large_binary()).take(pa.array(rest)))
        number[rest] = -np.fromiter(hashes, np.int64, len(rest)) - 1
        places, n = np.append(coded.indices.to_numpy() + np.int32(1), np.zeros(LONGEST, np.int32)), len(words)
        pieces = np.append(pieces, np.full(LONGEST, -1, np.int32))
        following = [np.where(pieces[:n] == pieces[k : n + k], places[k : n + k], 0) for k in range(LONGEST)]
        yield np.stack(following), np.append(0, number)


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """32-bit hashes of pairs of word numbers."""
    mixed = first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.astype(np.uint64)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.int64)


def frequent_pairs(docs: DataFrame, common: pa.Table, min_count: int) -> np.ndarray:
    """A bitmap of fixed size, by ``pair_hash``: set for every two neighbouring words that occur together
    ``min_count`` times, and for some others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for following, number in numbered_words(batches, common):
            first, second = following[:2, following[1] > 0]
            hashes, counts = np.unique(pair_hash(number[first], number[second]), return_counts=True)
            yield pa.record_batch([hashes.astype(np.uint32).view(np.int32), counts.astype(np.int32)], ["hash", "f"])

    often = docs.mapInArrow(count, "hash int, f int").groupBy("hash").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count)
    place = F.pmod("hash", F.lit(PAIR_BITS))
    words = often.groupBy(F.shiftright(place, 3).alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1), place % 8)).alias("bits")).toArrow()
    bitmap = np.zeros(PAIR_BITS // 8, np.uint8)
    bitmap[words["at"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def count_phrases(docs: DataFrame, common: pa.Table, min_count: int) -> DataFrame:
    """``phrase`` (an array of two to four word numbers) and ``f``, for those that occur ``min_count`` times."""
    bitmap = frequent_pairs(docs, common, min_count)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for following, number in numbered_words(batches, common):
            together = following[1] > 0
            for k in range(1, LONGEST):
                place = pair_hash(number[following[k - 1]], number[following[k]]) % PAIR_BITS
                together = together & (following[k] > 0) & (bitmap[place >> 3] >> (place & 7) & 1 > 0)
                following[k] *= together
            w1, w2, w3, w4 = following[:, following[1] > 0].astype(np.int64)
            head, tail = w1 * len(number) + w2, w3 * len(number) + w4
            order = np.lexsort((tail, head))
            head, tail = head[order], tail[order]
            first = np.flatnonzero((np.diff(head, prepend=-1) != 0) | (np.diff(tail, prepend=-1) != 0))
            words = [number[x[first]] for pair in (head, tail) for x in np.divmod(pair, len(number))]
            yield pa.record_batch([*words, np.diff(first, append=len(head))], [*COLUMNS, "f"])

    windows = docs.mapInArrow(count, ", ".join(f"{c} long" for c in [*COLUMNS, "f"]))
    windows = windows.groupBy(*COLUMNS).agg(F.sum("f").alias("f"))
    # summed over, a column is null; a window padded with 0 repeats a shorter phrase that has a row of its own
    sums = windows.rollup(*COLUMNS).agg(F.sum("f").alias("f")).where((F.col("f") >= min_count) & F.col("w2").isNotNull())
    phrase = F.array_compact(F.array(*COLUMNS)).alias("phrase")
    return sums.select(phrase, "f").where(~F.array_contains("phrase", F.lit(0).cast("long")))


def least_cut(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with ``score``, ``l`` and ``r`` of the cut that scores least, the first of several such."""
    counts = phrases.unionByName(words.select(F.array("number").alias("phrase"), "f"))
    size = F.size("phrase")
    cuts = phrases.select("phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"head": F.slice("phrase", 1, F.col("k")), "tail": F.slice("phrase", F.col("k") + 1, size)})
    cuts = cuts.join(counts.select(F.col("phrase").alias("head"), F.col("f").alias("l")), "head")
    cuts = cuts.join(counts.select(F.col("phrase").alias("tail"), F.col("f").alias("r")), "tail")
    # decimals, as the product can pass 64 bits
    score = F.expr("(2000000 * cast(a AS decimal(19,0))) div (cast(l AS decimal(19,0)) + r)").alias("score")
    least = cuts.groupBy("phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    return least.select("phrase", "a", "cut.score", "cut.l", "cut.r")


def not_within_longer(phrases: DataFrame, scored: DataFrame, share_pct: int) -> DataFrame:
    """``scored`` without phrases that are part of a longer one at least ``share_pct`` percent as frequent."""
    size = F.size("phrase")
    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("phrase", i, n))))
    parts = phrases.where(size > 2).select(F.explode(spans).alias("phrase"), "f").groupBy("phrase").agg(F.max("f").alias("longer_f"))
    inside = F.coalesce(100 * F.col("longer_f") >= share_pct * F.col("a"), F.lit(False))
    return scored.join(parts, "phrase", "left").where(~inside).drop("longer_f")


def find_collocations(
    docs: DataFrame, min_count: int = 30, share_pct: int = 80, top: int = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase has two to four words of one piece and occurs ``a >= min_count`` times. ``l`` and ``r`` are the
    counts of its two parts where it is cut so that ``score = floor(2000000 * a / (l + r))`` is least. Phrases
    that mostly occur as part of a longer one are left out. ``n`` counts the words of the language."""
    ship_to_workers(docs.sparkSession)
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang")
    docs = docs.select(lang, F.coalesce(text_col, F.lit("")).alias("text"))
    words = stored(count_words(docs), "word-counts")
    short = words.where((F.octet_length("word") <= COMMON_BYTES) & (F.octet_length("lang") <= COMMON_BYTES))
    common = short.orderBy(F.desc("f"), "lang", "word").limit(COMMON).select("lang", "word").toArrow()
    common = common.append_column("number", pa.array(np.arange(1, len(common) + 1)))
    phrases = stored(count_phrases(docs, common, min_count), "phrases")

    numbered = docs.sparkSession.createDataFrame(common, "lang string, word string, number long")
    words_left = words.where(F.col("f") >= min_count).join(numbered, ["lang", "word"], "left")
    names = stored(words_left.withColumn("number", F.coalesce("number", hashed_number())), "word-numbers")
    scored = not_within_longer(phrases, least_cut(phrases, names), share_pct)

    by_lang = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    first = names.select("lang", F.col("number").alias("first"))
    best = scored.withColumn("first", F.col("phrase")[0]).join(first, "first").withColumn("rank", F.rank().over(by_lang)).where(F.col("rank") <= top)
    spelt = best.select("*", F.posexplode("phrase").alias("at", "number")).join(names.select("number", "word"), "number")
    spelt = spelt.groupBy("lang", "phrase", "a", "l", "r", "score").agg(F.array_sort(F.collect_list(F.struct("at", "word")))["word"].alias("words"))
    spelt = spelt.withColumn("phrase", F.concat_ws(" ", "words"))
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    ranked = spelt.withColumn("rank", F.row_number().over(by_lang.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
