"""Benchmark decontamination that also catches re-parameterised questions.

Texts are turned into templates: numbers, units after a number, and capitalised
names inside a sentence become typed placeholders, all else lower-case words. As
names also start sentences and copies may change case, windows match as well if
they agree with every capitalised word left open, or with none. A document holds a benchmark item if at least ``similarity`` of the item's
windows of five template words occur in it. Where the item has placeholders,
its values must also map to the document's values consistently: the same
number, unit or name must be replaced by the same one throughout a passage.

Defined results: null and empty texts hold nothing. Items with fewer words than
a window, or placeholders only, are too unspecific to match. Repeated rows of
``items`` count once; documents that share an id are judged together.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partgather.llm.text import stored

#: Marks before numbers, names and units; their values follow up to the next space.
NUMBER, NAME, UNIT = "\ue000", "\ue001", "\ue002"
#: Mark before a capitalised word that may be a name or just start a sentence.
INITIAL = "\ue003"
MARKS = f"[{NUMBER}-{UNIT}]"
UNITS = (
    "mm|cm|km|m|miles?|mi|feet|foot|ft|inch(?:es)?|yards?|mg|kg|g|grams?|pounds?|lbs?|tons?|ml|l|lit(?:er|re)s?|gallons?|seconds?|sec|s|"
    "minutes?|min|hours?|h|days?|weeks?|months?|years?|dollars?|euros?|cents?|usd|eur|percent|degrees?|volts?|v|watts?|w|kwh|mph|kph|hz"
)
REWRITES = (
    (f"[{NUMBER}-{INITIAL}]", " "),
    (r"(?<=[\p{L}\p{N},;] )(\p{Lu}\p{Ll}+)", f"{NAME}$1"),
    (rf"(?<![\p{{L}}\p{{N}}{NAME}])(\p{{Lu}}\p{{Ll}}+)", f"{INITIAL}$1"),
    (r"\d+(?:[.,]\d+)*", f" {NUMBER}$0 "),
    (rf"({NUMBER}\S+) {{1,2}}((?i:{UNITS}))(?![\p{{L}}\p{{N}}])", f"$1 {UNIT}$2"),
    (rf"[^\p{{L}}\p{{N}}{NUMBER}-{INITIAL}.,]+|[.,](?!\d)|(?<!\d)[.,]", " "),
    (r" {2,}", " "),
)
#: Item windows up to this number are broadcast to the documents; more are joined by a shuffle.
MAX_BROADCAST_WINDOWS = 1_000_000


def marked(text: Column) -> Column:
    """Lower-case words of a text, with a mark before every value that a template leaves open."""
    return F.trim(F.lower(reduce(lambda t, rewrite: F.regexp_replace(t, *rewrite), REWRITES, F.coalesce(text, F.lit("")))))


def templates(marked_text: Column) -> Column:
    """Words of a marked text without the values behind the marks: with names inside sentences
    left open, with all capitalised words left open, and with none."""
    inside = F.replace(marked_text, F.lit(INITIAL), F.lit(""))
    every = F.replace(marked_text, F.lit(INITIAL), F.lit(NAME))
    none = F.replace(inside, F.lit(NAME), F.lit(""))
    return F.array(*[F.split(F.regexp_replace(text, rf"({MARKS})\S+", "$1"), " ") for text in (inside, every, none)])


def windows(templates: Column, width: int, of_window: Callable[[list[Column]], Column]) -> Column:
    """``of_window`` of every template for each run of ``width`` words, in order."""

    def each(templates: Column) -> Column:
        starts = F.when(F.size(templates[0]) >= width, F.sequence(F.lit(0), F.size(templates[0]) - width))
        return F.transform(starts, lambda start: F.array(*[of_window([F.get(templates[k], start + i) for i in range(width)]) for k in range(3)]))

    return F.transform(F.array(templates), each)[0]  # within the outer transform the words are computed only once


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``item_id`` and ``coverage``, the share of the item's windows that the document holds."""
    marked_docs = docs.select(F.col(id_col).alias("doc_id"), marked(F.col(text_col)).alias("marked"))
    marked_items = items.select(F.col(item_col).alias("item_id"), marked(F.col(text_col)).alias("item")).distinct()

    def hash_and_words(words: list[Column]) -> Column:
        return F.struct(F.xxhash64(*[F.xxhash64(word) for word in words]).alias("hash"), F.concat(*words).alias("words"))

    item_windows = windows(templates(F.col("item")), width, hash_and_words)
    item_windows = marked_items.select("item_id", "item", F.posexplode(item_windows).alias("item_at", "forms"))
    item_windows = item_windows.where(~F.col("forms")[0]["words"].rlike(f"^{MARKS}+$"))
    totals = item_windows.groupBy("item_id", "item").agg(F.count("*").alias("total"))
    item_windows = item_windows.select("item_id", "item", "item_at", F.explode(F.array_distinct("forms")).alias("window"))
    item_windows = item_windows.select("item_id", "item", "item_at", "window.hash").where(~F.col("window.words").rlike(f"^{MARKS}+$"))
    keys = item_windows.select("hash", "item_id", "item_at", F.xxhash64("item").alias("item_hash"))
    keys = F.broadcast(keys) if keys.count() <= MAX_BROADCAST_WINDOWS else keys

    hashed = F.transform(templates(F.col("marked")), lambda words: F.transform(words, lambda word: F.xxhash64(word)))  # each word once, not per window
    doc_windows = F.posexplode(windows(hashed, width, lambda hashes: F.xxhash64(*hashes))).alias("at", "forms")
    held = marked_docs.select("doc_id", doc_windows).select("doc_id", "at", F.explode("forms").alias("hash")).join(keys, "hash")
    passages = held.groupBy("doc_id", "item_id", "item_hash", (F.col("at") - F.col("item_at")).alias("shift"))
    passages = passages.agg(F.collect_set("item_at").alias("places"))
    found = passages.groupBy("doc_id", "item_id", "item_hash").agg(F.collect_list(F.struct("shift", "places")).alias("passages"))

    def coverage(passages: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.transform(passages, lambda p: p["places"])))) / F.col("total")

    totals = totals.withColumn("item_hash", F.xxhash64("item"))
    likely = found.join(totals, ["item_id", "item_hash"]).where(coverage(F.col("passages")) >= similarity)
    likely = stored(likely, "likely-leaks")  # both kinds of items below need it, and it takes all windows of the corpus

    def consistent(passage: Column) -> Column:
        """Whether each value of the item stands for one value of the document throughout the passage."""
        words = F.array_distinct(F.flatten(F.transform(passage["places"], lambda at: F.sequence(at, at + (width - 1)))))
        pairs = F.transform(words, lambda at: F.struct(F.col("item_words")[at].alias("item"), F.get("doc_words", at + passage["shift"]).alias("doc")))
        names = F.filter("item_words", lambda word: word.startswith(NAME))

        def is_value(word: Column) -> Column:
            return word.rlike(MARKS) | F.array_contains(names, F.replace(word, F.lit(INITIAL), F.lit(NAME)))

        def bare(word: Column) -> Column:
            return F.translate(word, NAME + INITIAL, "")

        values = F.filter(pairs, lambda pair: is_value(pair["item"]))
        values = F.array_distinct(F.transform(values, lambda pair: F.struct(bare(pair["item"]).alias("item"), bare(pair["doc"]).alias("doc"))))
        return F.size(values) == F.size(F.array_distinct(F.transform(values, lambda pair: pair["item"])))

    open_items = F.col("item").rlike(MARKS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    checked = likely.where(open_items).join(texts, F.col("doc_id").eqNullSafe(F.col("id")))
    checked = checked.withColumns({"item_words": F.split("item", " "), "doc_words": F.split(marked(F.col("text")), " ")})
    checked = checked.withColumn("passages", F.filter("passages", consistent))
    leaks = likely.where(~open_items).select("doc_id", "item_id", coverage(F.col("passages")).alias("coverage"))
    leaks = leaks.union(checked.select("doc_id", "item_id", coverage(F.col("passages")).alias("coverage")).where(F.col("coverage") >= similarity))
    return leaks.groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"))
