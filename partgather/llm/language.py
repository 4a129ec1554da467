"""Language identification by unigram piece models, summed over all segmentations.

The pieces come from a fixed public vocabulary. Each language has a probability
for every piece; a word's probability is the sum over all ways to cut it into
pieces, computed by a forward pass over its characters. Training is
expectation-maximisation: each round counts, in Spark, the pieces that the
current model expects in the training words.

Defined results: a null text and one without letters get language ``und`` and
score 0, and so does every text when there are no training rows.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partgather.session import checkpoint_root, ship_to_workers

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]{1,24}")
#: Probability of a character that is not in the vocabulary.
UNSEEN = 1e-7
#: Words whose scores a worker keeps, and characters of text it looks at in one go.
MAX_CACHED_WORDS, SLICE_CHARS = 400_000, 2_000_000
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """The vocabulary's lower-case pieces made of letters, found by hash in many words at once."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = (model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size()))
        self.pieces = sorted({p for p in pieces if p.isalpha()}, key=len)
        self.by_length = {}
        first = 0
        for length, own in groupby(self.pieces, len):
            hashes = self.hashes(self.codes(list(own)), length)[:, 0]
            order = np.argsort(hashes)
            self.by_length[length] = hashes[order], first + order
            first += len(order)

    @staticmethod
    def codes(words: list[str]) -> np.ndarray:
        """Code points of words of equal length, one row per word."""
        return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64)

    @staticmethod
    def hashes(codes: np.ndarray, length: int) -> np.ndarray:
        """Hash of the substring of ``length`` characters at every start."""
        n = codes.shape[1] - length + 1
        out = np.zeros((len(codes), n), dtype=np.uint64)
        for k in range(length):
            out = (out + codes[:, k : k + n]) * HASH_FACTOR
            out ^= out >> np.uint64(29)
        return out

    def occurrences(self, words: list[str]) -> dict[tuple[int, int], np.ndarray]:
        """By start and length: the piece of each word there, or one of two extra numbers,
        ``n`` for no piece and ``n + 1`` for a single character outside the vocabulary."""
        codes, n, found = self.codes(words), len(self.pieces), {}
        for length in range(1, codes.shape[1] + 1):
            known, numbers = self.by_length.get(length, (np.zeros(0, np.uint64), None))
            if len(known):
                hashes = self.hashes(codes, length)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                pieces = np.where(known[at] == hashes, numbers[at], n + (length == 1))
                found |= {(start, length): pieces[:, start] for start in range(pieces.shape[1]) if (pieces[:, start] != n).any()}
        return found


@lru_cache(maxsize=1)
def vocabulary(model_file: str) -> Pieces:
    return Pieces(model_file)


def forward(found: dict[tuple[int, int], np.ndarray], n_words: int, length: int, p: np.ndarray) -> np.ndarray:
    """Summed probability of all segmentations of each word's first 0 to ``length`` characters."""
    sums = np.zeros((length + 1, n_words, p.shape[1]))
    sums[0] = 1
    for start, size in sorted(found):
        sums[start + size] += sums[start] * p[found[start, size]]
    return sums


def by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the words of each length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


@dataclass(frozen=True)
class LanguageModel:
    """Probability of every piece (row) in every language (column)."""

    languages: list[str]
    probabilities: np.ndarray
    model_file: str

    def log_words(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        out = np.zeros((len(words), len(self.languages)))
        for length, own in by_length(words):
            found = vocabulary(self.model_file).occurrences([words[i] for i in own])
            out[own] = np.log(forward(found, len(own), length, self.probabilities)[length])
        return out


def expected_pieces(words: list[str], n: np.ndarray, p: np.ndarray, pieces: Pieces) -> np.ndarray:
    """How often each piece is used, on average over the segmentations of words that occur ``n`` times."""
    total = np.zeros(len(p))
    for length, own in by_length(words):
        found = pieces.occurrences([words[i] for i in own])
        before = forward(found, len(own), length, p[:, None])[:, :, 0]
        after = np.zeros_like(before)
        after[length] = n[own] / before[length]
        for start, size in sorted(found, reverse=True):
            used = p[found[start, size]] * after[start + size]
            after[start] += used
            total += np.bincount(found[start, size], used * before[start], len(p))
    return total


def fit_languages(
    docs: DataFrame,
    model_file: str | None = None,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    max_docs: int = 10_000,
    rounds: int = 3,
) -> LanguageModel:
    """Learn from the rows with a language, or from about ``max_docs`` of them chosen by a hash of their id.

    ``model_file`` is a sentencepiece model that every worker can read; by default
    ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names."""
    spark = docs.sparkSession
    ship_to_workers(spark)
    checkpoint_root(spark)
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = rows.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    share = min(1.0, max_docs / max(rows.count(), 1))
    rows = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * share))

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for lang, texts in b.groupby("lang")["text"]:
                found = Counter(w for text in texts for w in LETTERS.findall(text.lower()))
                yield pd.DataFrame({"lang": lang, "word": list(found), "n": list(found.values())})

    words = rows.select("lang", "text").mapInPandas(count_words, "lang string, word string, n long")
    words = words.groupBy("lang", "word").agg(F.sum("n").cast("double").alias("n")).checkpoint()
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    n_pieces = len(vocabulary(path).pieces)
    p = np.full((n_pieces + 2, len(languages)), 1 / n_pieces)
    for _ in range(rounds):
        p[n_pieces:] = [[0], [UNSEEN]]
        model = LanguageModel(languages, p, path)

        def expected(batches: Iterator[pd.DataFrame], model: LanguageModel = model) -> Iterator[pd.DataFrame]:
            for b in batches:
                for lang, own in b.groupby("lang"):
                    column = model.probabilities[:, model.languages.index(lang)]
                    used = expected_pieces(list(own["word"]), own["n"].to_numpy(), column, vocabulary(path))[:n_pieces]
                    yield pd.DataFrame({"lang": lang, "piece": np.flatnonzero(used), "used": used[used > 0]})

        counted = words.mapInPandas(expected, "lang string, piece int, used double").groupBy("lang", "piece").agg(F.sum("used").alias("used"))
        counts = counted.toPandas()  # at most one row per piece and language
        p = np.full((n_pieces + 2, len(languages)), 0.01)
        p[counts["piece"], [languages.index(x) for x in counts["lang"]]] += counts["used"]
        p /= p[:n_pieces].sum(axis=0)
    p[n_pieces:] = [[0], [UNSEEN]]
    return LanguageModel(languages, p, path)


def identify_language(model: LanguageModel, text: Column) -> Column:
    """Most likely language of the whole text and its posterior probability, as ``lang_pred`` and ``score``."""

    @F.pandas_udf("lang_pred string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        numbers: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages)))

        def total(found: list[list[str]]) -> Iterator[tuple[str, float]]:
            nonlocal scores
            if len(numbers) > MAX_CACHED_WORDS:
                numbers.clear()
                scores = scores[:0]
            new = [w for w in set().union(*found) if w not in numbers]
            numbers.update(zip(new, range(len(numbers), len(numbers) + len(new))))
            scores = np.vstack([scores, model.log_words(new)])
            for words in found:
                if not words or not model.languages:
                    yield UNKNOWN, 0.0
                    continue
                logs = scores[np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))].sum(axis=0)
                best = int(logs.argmax())
                yield model.languages[best], 1 / np.exp(logs - logs[best]).sum()

        for texts in batches:
            rows, found, n_chars = [], [], 0
            for t in texts:
                found.append(LETTERS.findall((t or "").lower()))
                n_chars += len(t or "")
                if n_chars > SLICE_CHARS:
                    rows += total(found)
                    found, n_chars = [], 0
            yield pd.DataFrame([*rows, *total(found)], columns=["lang_pred", "score"])

    return identified(text)
