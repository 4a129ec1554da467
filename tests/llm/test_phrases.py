"""Collocations against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import pytest

from partgather.llm import phrases

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def collocations(rows, min_count, share_pct, top):
    """``(lang, rank, phrase, a, l, r, n, score)`` by counting all phrases of each length."""
    counts = Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            counts.update((lang or "und", *words[i : i + k]) for i in range(len(words)) for k in range(1, 5) if i + k <= len(words))
    often = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    longer = Counter()
    for (lang, *words), a in often.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                part = (lang, *words[i : i + k])
                longer[part] = max(longer[part], a)
    found = {}
    for p, a in often.items():
        if 100 * longer[p] >= share_pct * a:
            continue
        cuts = [(p[:k], (p[0], *p[k:])) for k in range(2, len(p))]
        score, k = min((2000000 * a // (counts[x] + counts[y]), k) for k, (x, y) in enumerate(cuts))
        l, r = (counts[x] for x in cuts[k])
        found.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), l, r))
    n = Counter()
    for p, a in counts.items():
        n[p[0]] += a * (len(p) == 2)
    return sorted(
        (lang, rank, p.decode(), -a, l, r, n[lang], -score)
        for lang, own in found.items()
        for rank, (score, a, p, l, r) in enumerate(sorted(own)[:top], 1)
    )


def texts(seed: int, n: int):
    rng = random.Random(seed)
    words = "New YORK new york stock É é exchange the of a b 的 the".split(" ")
    for _ in range(n):
        yield "".join(rng.choice(words) + rng.choice([" ", " ", "\t", "  ", ". ", "\n", "\r\n"]) for _ in range(rng.randrange(30)))


@pytest.mark.parametrize(("common", "top"), [(1 << 18, 2000), (3, 5)])
def test_collocations_equal_counts_of_all_phrases(spark, monkeypatch, common, top):
    monkeypatch.setattr(phrases, "COMMON", common)
    rows = [(t, random.Random(i).choice(["en", "de", None, "und"])) for i, t in enumerate(texts(1, 300))]
    rows += [(None, "en"), ("", "en"), ("...", "xx"), ("one", "xx"), *[("again and again and again", "en")] * 9, ("la " * 3000, "fr"), ("x" * 100_000, "fr")]
    docs = spark.createDataFrame([(t, lang, "a", 1, 2) for t, lang in rows], "text string, lang string, word string, f int, w1 int")
    found = phrases.find_collocations(docs, min_count=4, top=top)
    expected = collocations(rows, 4, 80, top)
    assert sorted(map(tuple, found.collect())) == expected
    assert {r[0] for r in expected} == {"en", "de", "und", "fr"}


def test_no_texts_have_no_collocations(spark):
    assert phrases.find_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
