"""Token ids and counts, page text, licences, quality, shards and the mix.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
import tiktoken

from aeroagg.llm import byte_pairs, licenses, main_text, mixing, quality, shards, stages, token_counts

ODD = [None, "", " ", "a", "aaaa" * 300, "It's  fine\n\n ok", "naïve 中文 😀\x1c\x85\xa0!", "<|endoftext|>", "ab" * 400 + "\n", "x" * 3000]


def docs_of(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "en", source, 0, "extra") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long, id string")


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_pairs.read_ranks(spark, "file://" + os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY))


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks):
    rng = random.Random(1)
    pieces = ["a", "b", "the", "ing", " ", "  ", "\n", "1", "é", "中", "!", "==", "'s", "😀", "A", "aaaa"]
    texts = ODD + ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(300)]
    reference = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_pairs.encode_texts(docs_of(spark, texts), ranks)
    for r in byte_pairs.decode_ids(coded, ranks).collect():
        text = texts[r["doc_id"]] or ""
        assert r["token_ids"] == reference.encode_ordinary(text) and bytes(r["data"]).decode() == text


def test_a_new_pair_of_lower_rank_is_merged_at_once():
    ranks = {bytes([b]): i for i, b in enumerate(b"abcd")} | {b"cd": 4, b"abcd": 5, b"ab": 6}
    ranks |= {bytes([b]): 7 + b for b in range(256) if b not in b"abcd"}
    words = [b"abcdab", b"ab", b"abcab", b"abcdab" * 20]
    coded = byte_pairs.replay_merges(words, byte_pairs.Merges(ranks))
    assert [np.frombuffer(ids, np.int32).tolist() for ids in coded] == [[5, 6], [6], [6, 2, 6], [5, 6] * 20]


def test_token_counts_equal_the_best_split(spark):
    scores = {b"a": -3.0, b"b": -3.5, b"ab": -4.0, b"ba": -4.5, b"aba": -6.0, b"bb": -9.0}
    texts = ["abab", "aba", "bbb", "a", "", None, "abaab", "babab"]

    def best(word):
        if not word:
            return 0.0, 0
        options = [(s + best(word[len(t):])[0], best(word[len(t):])[1] - 1) for t, s in scores.items() if word.startswith(t)]
        return max(options)

    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs_of(spark, texts), scores).collect()}
    assert got == {i: -best((t or "").encode())[1] for i, t in enumerate(texts)}


PAGE = """<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav><div class="ad">Buy</div>{}<footer>Foot</footer></body></html>"""


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>", ""), ("just text", "just text"),
    (PAGE.format("<article><h1>A &amp; B</h1><p>one\n two<br>three<p>four <b>bold</b></p><script>x('</p>')</script></article>"),
     "A & B\n\none two three\n\nfour bold"),
    (PAGE.format("<main><form>f</form><p class='lead'>in</p><section id=comments><p>me too</p></section></main>out"), "in"),
    (PAGE.format("<div>plain <i>page</i></div>"), "plain page")])
def test_main_text_of_a_page(spark, html, text):
    assert "\n\n".join(t for _, t in main_text.blocks(html)) == text


def test_open_text_repeated_on_a_host_is_boilerplate(spark):
    legal = " ".join(f"clause{i * i}" for i in range(60))
    page = lambda i: f"<div>{legal}</div><div>story number {i} is told here</div>"
    rows = [(i, f"http://one.example/{i}", page(i)) for i in range(3)] + [(9, "http://two.example/", page(9)), (10, None, None)]
    got = {r[0]: r[2] for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[9] == f"{legal}\n\nstory number 9 is told here" and got[10] == ""
    assert all(legal[:200] not in got[i] and f"number {i} is told" in got[i] for i in range(3))


def test_names_that_content_has_too_are_settled_by_repetition(spark):
    page = lambda i: (f"<nav>Menu</nav><article><div class='header'><h1>Title {i}</h1></div><p>Story {i}.</p><div class='share'>Share this</div>"
                      f"<section class='related-work'><p>Others found {i} before.</p></section><div class='ad'>Buy {i}</div></article>")
    rows = [(i, f"http://one.example/{i}", page(i)) for i in range(3)] + [(9, "http://two.example/", page(9))]
    got = {r[0]: r[2] for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    # Only pages of one host tell that the sharing line is boilerplate.
    assert got == {i: f"Title {i}\n\nStory {i}.\n\nOthers found {i} before." for i in range(3)} | {
        9: "Title 9\n\nStory 9.\n\nShare this\n\nOthers found 9 before."}


def test_a_menu_marked_on_one_page_is_known_on_another(spark):
    rows = [(1, "http://one.example/1", "<nav>Home and news</nav><article>Story 1</article>"),
            (2, "http://one.example/2", "<div>Home and news</div><div>Story 2</div>"),
            (3, "http://two.example/3", "<div>Home and news</div><div>Story 3</div>")]
    got = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r[0]: (r["text"], r["n_repeated"]) for r in got} == {1: ("Story 1", 13), 2: ("Story 2", 13), 3: ("Home and news\n\nStory 3", 0)}


def test_licence_phrases_and_notices(spark):
    texts = ["ALL rights-reserved. CC BY CC by", "Licensed under the Apache Licence, I mean License, Version 2.0", None, "...", "all rights",
             "Released under the MIT License."]
    got = {r["doc_id"]: tuple(r)[1:] for r in licenses.scan_licenses(docs_of(spark, texts)).collect()}
    assert got[0] == (7, 3, 0, 5, "cc-by,reserved", "cc-by,reserved", 1.0)
    assert got[2] == got[3] == (0, 0, None, None, "", "", 0.0)
    assert got[4][:5] == (2, 0, None, None, "") and got[4][6] == 0.5
    assert got[5][4:] == ("", "mit", 1.0)


@pytest.mark.parametrize("text, labels", [
    # whole, with a word put in, and with one left out
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("Permission is hereby granted, entirely free of charge, to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of software and associated documentation files", "mit"),
    # cut off half way
    ("Permission is hereby granted, free of charge, to any person", ""),
    # notices that differ in the name only
    ("under the terms of the GNU Lesser General Public License", "gpl,lgpl"),
    ("under the terms of the GNU General Public License", "gpl"),
    ("under the terms of the GNU Affero General Public License", "agpl,gpl"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", ""),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "cc-by-nc"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
    ("This Source Code Form is subject to the terms of the Company Public License", ""),
    ("Licensed under the Apache License, Version 1.1", "")])
def test_edited_cut_and_similar_notices(spark, text, labels):
    found = licenses.scan_licenses(docs_of(spark, [text, "word " * 9 + text + " more of the same."])).collect()
    assert [r["labels"] for r in found] == [labels, labels]


def test_names_stand_in_their_notices():
    assert all(f" {name} " in f" {wording} " for wording, _, name in licenses.NOTICES if name)


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 8)))
    prose = lambda: " ".join(" ".join(word() for _ in range(9)).capitalize() + "." for _ in range(12))
    texts = [prose() for _ in range(80)] + [" ".join(f"{word()}###" for _ in range(90)) for _ in range(8)]
    texts += ["go on " * 60, "a b\nc d\na b\n\n \n", None]
    got = {r["doc_id"]: r for r in quality.judge(docs_of(spark, texts)).collect()}
    assert all(got[i]["kept"] for i in range(80)) and not any(got[i]["kept"] for i in range(80, 91))
    assert tuple(got[89])[1:6] == (6, 6, 0, 1, 0) and tuple(got[90])[1:6] == (0, 0, 0, 0, 0)
    assert got[88]["n_repeat_words"] == 120 and got[88]["base_failed"] and got[80]["n_symbols"] == 270


def test_shards_are_contiguous_and_even(spark):
    rng = random.Random(3)
    texts = [None, ""] + ["é" * rng.randint(0, 40) for _ in range(398)]
    rows = sorted(shards.byte_shards(docs_of(spark, texts), 7).collect())
    assert [r["doc_id"] for r in rows] == list(range(400)) and [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    assert all(r["text_crc32"] == zlib.crc32((texts[r["doc_id"]] or "").encode()) for r in rows)
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 2 * 81
    assert all([r["slot"] for r in rows if r["shard"] == s] == list(range(sum(r["shard"] == s for r in rows))) for s in range(7))
    assert shards.byte_shards(docs_of(spark, [])).count() == 0


def test_mix_meets_its_targets(spark):
    assert mixing.source_targets([("a", 100), ("b", 100), (None, 100)]) == [200.0, 250 / 3, 500 / 3]
    rows = [(i, "w " * (i % 17), s) for i, s in enumerate(["a"] * 200 + ["b"] * 50 + [None] * 30 + ["a"] * 2)] + [(0, "", "a")]
    docs = spark.createDataFrame(rows + [(7, "w w", "b")] * 2, "doc_id long, text string, source string")
    sizes, pieces = mixing.mix_sources(docs, block_words=16)
    taken = {}
    for r in pieces.join(sizes, ["row", "start"]).collect():
        taken[r["source"]] = taken.get(r["source"], 0) + r["words"]
    assert taken == {r["source"]: int(r["target"]) for r in sizes.collect()}
    turns = [r["turn"] for r in pieces.select("turn").distinct().collect()]
    assert len(turns) == sum(-(-t // 16) for t in taken.values())


def test_shortened_texts_keep_their_line_breaks(spark):
    rows = spark.createDataFrame([(" a\n b  c\n\nd e ", 3), ("a\tb c", 1), ("é\n\nf g", 2)], "text string, n long")
    got = [r[0] for r in rows.select(stages.first_words(F.col("text"), F.col("n"))).collect()]
    assert got == [" a\n b  c", "a", "é\n\nf"]


def test_steps_keep_columns_and_clean_rows(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 8)))
    prose = lambda: " ".join(" ".join(word() for _ in range(9)).capitalize() + "." for _ in range(12))
    texts = [prose() for _ in range(20)]
    docs = docs_of(spark, texts + [texts[0], texts[1] + " " + texts[2][:300], None])
    good = stages.keep_good(spark, docs, "")
    assert good.columns == docs.columns and {r["doc_id"] for r in good.collect()} == set(range(22))
    single = stages.keep_one_of_similar(spark, good, "")
    assert {r["doc_id"] for r in single.collect()} == set(range(20)) | {21}
    cut = {r["doc_id"]: r for r in stages.cut_repeated_passages(spark, single, "").collect()}
    assert cut[5]["text"] == texts[5] and texts[2][300:] in cut[2]["text"]
    # One copy of each repeated passage stays, in whichever document it is.
    for passage in (texts[1], texts[2][:300]):
        assert sum(r["text"].count(passage) for r in cut.values()) == 1
    mixed = stages.mix_by_source(spark, single, "")
    assert mixed.columns == docs.columns and mixed.count() >= 21
