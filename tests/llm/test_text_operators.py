"""Every text operator against a plain computation, on small made-up texts.

The credentials below are invented for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from partgather.llm import decontaminate, exact, language, packing, pages, quality, secrets, simhash, substrings
from partgather.llm.components import component_roots

SCHEMA = "doc_id long, text string, kept string, hash int"  # extra columns named like inner ones
WORDS = "river stone under bright morning people carry seven heavy boxes along the narrow road before winter comes again".split()


def docs(spark, *texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def sentence(seed: int, n: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ly"]) for _ in range(n))


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies_differ_only_in_ascii_case(spark):
    found = by_id(exact.find_copies(docs(spark, "Abc É", "aBC É", "abc é", None, "", "Abc É")))
    assert [found[i]["keep_id"] for i in range(6)] == [5, 5, 2, 4, 4, 5]
    assert found[0]["group_size"] == 3
    assert found[3]["text_sha256"] == hashlib.sha256(b"").hexdigest()


def test_secrets_are_found_at_code_point_positions(spark):
    texts = ["é😀 Password = 'hunter22' and token: ab", "AKIA" + "Z9" * 8 + " " + "0a" * 12, None, "", "api_key:abcdef api-key:abcdef"]
    found = by_id(secrets.find_secrets(docs(spark, *texts)))
    spans = {i: [(x["kind"], x["start"], x["end"]) for x in r["findings"]] for i, r in found.items()}
    assert spans == {0: [("assign", 3, 23)], 1: [("access", 0, 20), ("hex", 21, 45)], 2: [], 3: [], 4: [("assign", 0, 14)]}


def test_trigram_query_is_derived_from_the_expression():
    assert secrets.trigram_query("a(?:bcd|xyz)e?[0-9]+") == [{frozenset({"abc", "bcd"}), frozenset({"axy", "xyz"})}]
    assert secrets.trigram_query("[0-9a-f]{24,}") == []


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 120)] + [(7, None)]
    roots = {r["node"]: r["root"] for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(1, 51)} | {i: 100 for i in range(101, 120)}


def test_near_duplicates_equal_all_pairs_comparison(spark):
    base = sentence(1, 400)
    texts = [base, base.upper(), base + " end", sentence(2), None, "", "one two", sentence(3)]
    found = by_id(simhash.find_near_duplicates(docs(spark, *texts)))
    prints = [simhash.simhash(t, 3) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    root[i] = min(root[i], root[j])
    assert [found[i]["component_id"] for i in range(len(texts))] == root
    assert found[4]["fingerprint"] == "0" * 16 and root[1] == 0


def test_leaves_of_fingerprints_are_not_broadcast(spark, capsys):
    classes = spark.createDataFrame([(k << 1, k) for k in range(50)], "bits long, first_id long")
    links = simhash.near_links(classes, 2)
    assert (0, 1) in {tuple(r) for r in links.collect()}
    links.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_reparameterised_questions_must_use_values_consistently(spark):
    question = "Tom has {0} apples and {1} gives Bob {2} km of rope; how many apples does {1} have if {0} more arrive at noon?"
    items = spark.createDataFrame([(1, question.format(12, "Anna", 3)), (2, None), (3, "1 2 3 4 5 6")], "item_id long, text string")
    same, other = question.format(40, "Maria", 7.5), question.format(40, "Maria", 7).replace("40 more", "41 more")
    leaks = decontaminate.find_leaks(docs(spark, f"Before. {same} After.", other, None, "", "1 2 3 4 5 6 7"), items).collect()
    assert [(r["doc_id"], r["item_id"]) for r in leaks] == [(0, 1)]


def test_names_at_sentence_starts_and_changed_case_are_matched(spark):
    apples = "{0} has {2} apples. {0} gives {3} of them to {1}. How many apples does {0} have left?"
    train = "A train leaves Boston at 9 and reaches Albany at 12, how fast did it go?"
    items = spark.createDataFrame([(1, apples.format("Tom", "Anna", 12, 3)), (2, train)], "item_id long, text string")
    texts = [apples.format("Maria", "Eva", 40, 7), train.upper(), train.lower(), apples.format("Maria", "Eva", 40, 7).replace("does Maria", "does Paul")]
    leaks = decontaminate.find_leaks(docs(spark, *texts), items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in leaks) == [(0, 1), (1, 2), (2, 2)]


def test_windows_of_the_documents_are_computed_once(spark, capsys):
    items = spark.createDataFrame([(1, "a train leaves at 9 and reaches the coast at noon"), (2, sentence(8, 12))], "item_id long, text string")
    leaks = decontaminate.find_leaks(docs(spark, "a train leaves at 7 and reaches the coast at noon", sentence(8, 12), sentence(9)), items)
    assert sorted((r["doc_id"], r["item_id"]) for r in leaks.collect()) == [(0, 1), (1, 2)]
    leaks.explain()
    assert "Generate" not in capsys.readouterr().out


def test_repeated_strings_match_brute_force(spark):
    rng = random.Random(4)
    parts = ["".join(rng.choice("abc dé") for _ in range(n)) for n in (90, 110, 130, 170, 260, 700)] + ["xy" * 80, "z" * 300]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 5))) for _ in range(60)] + [None, ""]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        expected[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(data, gone) if not g))
    found = by_id(substrings.drop_repeated_strings(docs(spark, *texts)))
    assert {i: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for i, r in found.items()} == expected


def test_near_copies_store_few_rows_when_repeated_strings_are_removed(spark, monkeypatch):
    rng = random.Random(5)
    text = "".join(rng.choice("abcdefgh ") for _ in range(30_000))
    changed = "".join("#" if at % 300 == 150 else c for at, c in enumerate(text))
    rows, write = [], substrings.stored

    def counted(df, name):
        rows.append((found := write(df, name)).count())
        return found

    monkeypatch.setattr(substrings, "stored", counted)
    found = by_id(substrings.drop_repeated_strings(docs(spark, text, changed)))
    assert found[0]["n_removed"] == 0 and found[1]["n_removed"] == len(text) - changed.count("#")
    assert sum(rows) < len(text) / 6


def test_packed_pieces_give_the_tokenizer_s_ids_back(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [sentence(i, 30 * i + 1) for i in range(12)] + [None, "", "a  b\n c's \t d", sentence(3, 91), "one <|endoftext|> two<|endoftext|>"]
    rows = packing.pack_documents(docs(spark, *texts), capacity=256, keep_ids=True).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [t for r in own for t in r["ids"]] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in own)
    for number in {r["sequence_id"] for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r["sequence_id"] == number), key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 256


def test_hosts_agree_on_the_main_container(spark):
    page = '<nav>Menu</nav><div class="post-{}"><h1>A &amp; B</h1><p>one<b>two</b><p>three</div><div class="comments">Nice one, thanks for it</div>'
    rows = [(1, "http://a.org/1", page.format(7)), (2, "http://a.org/2", page.format(8) + "<div>" + "long notice " * 9 + "</div>")]
    rows += [(3, "http://a.org/3", page.format(9)), (4, None, None), (5, "http://b.org", "plain < text")]
    texts = {r["page_id"]: r["text"] for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {1: "A & B onetwo three", 2: "A & B onetwo three", 3: "A & B onetwo three", 4: "", 5: "plain < text"}


@pytest.mark.parametrize(
    ("element", "kept"),
    [
        ('article class="post no-sidebar"', True),
        ('div class="content with-sidebar"', True),
        ('main id="comments-open"', True),
        ('div class="market-share"', True),
        ('div class="search-history social-science"', True),
        ('div class="site-header"', False),
        ('div class="post comments-list"', False),
        ('div id="sidebar2"', False),
        ('div class="share-buttons"', False),
        ('article class="comment"', False),
        ('section class="cookie-consent"', False),
    ],
)
def test_names_that_mark_noise(element, kept):
    tag = element.split()[0]
    page = pages.PageText(f"<body><{element}><p>A long story of the river.</p></{tag}></body>")
    assert page.text("") == ("A long story of the river." if kept else "")


def test_nested_and_sibling_containers_are_kept_whole(spark):
    long = "many words of a long story " * 20
    bodies = {
        1: f'<div class=post><h1>Title</h1><p>lead</p><div class=more>{long}</div></div>',
        2: f'<div class=post><div class=top><h1>Title</h1></div><div class=more>{long}</div></div>',
        3: f'<div class=post><div class=first>{long}</div><div class=second>{long}</div></div>',
    }
    rows = [(i, f"http://{i}.org", f"<html><body><div class=menu>Home</div>{b}<div class=legal>All rights</div></body></html>") for i, b in bodies.items()]
    texts = {r["page_id"]: r["text"] for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {1: f"Title lead {long}".strip(), 2: f"Title {long}".strip(), 3: f"{long}{long}".strip()}


def test_language_is_told_on_unseen_texts(spark):
    german = "der fluss und die steine unter hellem morgen tragen sieben schwere kisten entlang der schmalen strasse".split()
    rows = [(i, " ".join(random.Random(i).choices(german if i % 2 else WORDS, k=12)), "de" if i % 2 else "en") for i in range(60)]
    rows += [(100, None, "de"), (101, "123 !", "en"), (102, "kisten und steine", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(table.where("doc_id < 40"))
    found = by_id(table.select("doc_id", "lang", language.identify_language(model, F.col("text")).alias("x")).select("doc_id", "lang", "x.*"))
    assert all(found[i]["lang_pred"] == found[i]["lang"] for i in range(40, 60))
    assert [found[i]["lang_pred"] for i in (100, 101, 102)] == ["und", "und", "de"]


@pytest.mark.parametrize("labels", [[], [(0, 1)]])
def test_quality_without_both_labels_is_constant(spark, labels):
    model = quality.fit_quality(docs(spark, "a"), spark.createDataFrame(labels, "doc_id long, quality int"))
    assert model.score(quality.text_statistics([None, "text"])).tolist() == [1.0 if labels else 0.5] * 2


def test_quality_on_held_out_documents(spark):
    texts = [sentence(i) if i % 3 else sentence(i, 20).upper().replace(" ", "!! ") for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)], "doc_id long, quality int")
    model = quality.fit_quality(docs(spark, *texts), labels)
    scores = model.score(quality.text_statistics(texts[160:]))
    assert [s >= quality.ACCEPTED for s in scores] == [i % 3 > 0 for i in range(160, 240)]
