"""The jobs over whole tables against brute force, on a small folder with odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import zlib

import pytest
import tiktoken

import corpus_pipeline
from aeroagg.llm import byte_pairs, jaccard_join, licenses, mixing, quality, repeated_text, shards, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("etaoinshrdlué") for _ in range(rng.randint(2, 8)))
    prose = lambda n: " ".join(" ".join(word() for _ in range(9)).capitalize() + "." for _ in range(n))
    texts = [None, "", " \n ", "one", "All rights reserved. CC BY", "General Public License\n" * 3, "a b c\n\na b c\n", "go on " * 40]
    texts += [prose(12) for _ in range(12)]
    texts += [texts[9], texts[10].replace(".", " new.", 1), texts[11] + "\n" + texts[12][:500]]
    # A text longer than what is looked at in one piece, with a passage across the border that another text has too.
    long = prose(9000)
    at = (1 << 19) - 300
    border = long.encode()[at:at + 700].decode("utf-8", "ignore")
    texts += [long, "before " + border + " after"]
    rows = [(i, t, "en", ["a", "b", None][i % 3], 0) for i, t in enumerate(texts)]
    return rows + [rows[13], rows[0]]


@pytest.fixture(scope="module")
def docs():
    return made_up()


@pytest.fixture(scope="module")
def folder(spark, docs):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_repeated_passages(spark, docs, folder):
    data = [(i, (t or "").encode()) for i, t, *_ in docs]
    seen = {}
    for n, (_, text) in enumerate(data):
        for at in range(len(text) - 399):
            seen.setdefault(hash(text[at:at + 400]), []).append((n, at))
    spans = [[] for _ in data]
    for places in seen.values():
        if len(places) > 1:
            for n, at in places:
                spans[n].append((at, at + 400))
    want = []
    for (i, text), found in zip(data, spans):
        merged = repeated_text.merge_spans(found)
        kept = repeated_text.without(text, merged)
        want.append((i, len(text), len(text) - len(kept), len(merged), hashlib.sha256(kept).hexdigest()))
    assert rows(repeated_text.repeated_passages(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == sorted(want, key=repr)
    assert sum(r[2] > 0 for r in want) >= 8
    left = {r["doc_id"]: r["text"] for r in repeated_text.repeated_passages(spark, folder).collect()}
    assert left == {i: repeated_text.without(text, repeated_text.merge_spans(found)).decode("utf-8", "ignore")
                    for (i, text), found in zip(data, spans)}


def test_near_copies(spark, docs, folder):
    def shingles(text):
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {i: shingles(t) for i, t, *_ in docs}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    want = sorted(((i, len(sets[i]), root[i]) for i, *_ in docs), key=repr)
    assert rows(jaccard_join.near_copies(spark, folder), "doc_id", "n_shingles", "component_id") == want


def test_quality_counts(spark, docs, folder):
    def counted(text):
        text = text or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = {}
        for w in windows:
            times[w] = times.get(w, 0) + 1
        inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        n = len(words)
        return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
                n < 10 or 100 * len(inside) > 20 * n)

    got = rows(quality.document_quality(spark, folder), "doc_id", *quality.COUNTS, "base_failed")
    assert got == sorted(((i, *counted(t)) for i, t, *_ in docs), key=repr)


def test_token_digests(spark, docs, folder):
    ranks = byte_pairs.read_ranks(spark, "file://" + os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    sha = lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for i, text, *_ in docs:
        ids = library.encode_ordinary(text or "")
        want.append((i, len(ids), sha(",".join(map(str, ids)).encode()), sha((text or "").encode())))
    assert rows(byte_pairs.token_digests(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(want, key=repr)


def test_licence_phrases(spark, docs, folder):
    def base(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        hits = [(at, label) for phrase, label in licenses.PHRASES for at in range(len(words))
                if words[at:at + len(phrase.split())] == phrase.split()]
        places = [at for at, _ in hits]
        return len(words), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in hits}))

    got = rows(licenses.document_licenses(spark, folder), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert got == sorted(((i, *base(t)) for i, t, *_ in docs), key=repr)


def test_shards_hold_even_bytes(spark, docs, folder):
    got = rows(shards.document_shards(spark, folder), "doc_id", "size", "text_crc32", "shard", "slot")
    data = [(i, (t or "").encode()) for i, t, *_ in docs]
    assert [r[:3] for r in got] == sorted(((i, len(d) + 1, zlib.crc32(d)) for i, d in data), key=repr)
    for shard in {r[3] for r in got}:
        slots = sorted(r[4] for r in got if r[3] == shard)
        assert slots == list(range(len(slots)))


def test_mix_takes_what_it_aims_at(spark, docs, folder):
    got = mixing.source_mix(spark, folder).collect()
    sizes = {i: (len(WORD.findall(t or "")), s) for i, t, _, s, _ in docs}
    assert len(got) == len(docs) and all(r["size"] == sizes[r["doc_id"]][0] and r["taken"] <= 2 * r["size"] for r in got)
    for source in "a", "b", None:
        own = [r for r in got if sizes[r["doc_id"]][1] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1


@pytest.mark.parametrize("job", [
    jaccard_join.near_copies, repeated_text.repeated_passages, shards.document_shards, mixing.source_mix, quality.document_quality,
    token_counts.document_tokens, byte_pairs.token_digests, licenses.document_licenses], ids=lambda job: job.__name__)
def test_no_documents_give_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_pipeline_from_end_to_end(spark, docs, folder):
    mix = corpus_pipeline.run(spark, folder)
    ids = {r["doc_id"] for r in mix.collect()}
    assert "token_ids" in mix.columns and "text" not in mix.columns
    # Rejected: texts of under ten words, and one phrase over and over.  Of near copies one is left.
    assert ids & set(range(8)) == set() and len(ids & {9, 20}) == 1 and {8, 12, 13, 14} <= ids
