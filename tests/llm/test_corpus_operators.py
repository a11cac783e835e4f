"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts, vectors and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sellthrough.llm import (bpe, common, html_text, lang_id, licenses, merkle, mixing, sharding, simhash,
                             token_files, vector_search)
from sellthrough.llm.wavelet import WaveletMatrix
from sellthrough.operators.components import connected

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, print string"
LONG = "word after word. " * 20_000
ODD_TEXTS = [None, "", " \n\t", "One.", "one two three four five six", "One two three four five six", LONG,
             "<|endoftext|> it's\n\n  two  spaces", "naïve Straße 12½ ΑΣ 𝒳 漢字", "a\x1cb\x85c\xa0d", "same text", "same text"]


def table(spark, texts, ids=None, **columns):
    """Documents with the given texts, and columns whose names an operator might use itself."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, columns.get("lang", [None] * len(texts))[k], columns.get("source", ["s"] * len(texts))[k],
             None, "clash", "clash") for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def odd(spark):
    return table(spark, ODD_TEXTS)


@pytest.fixture
def empty(spark):
    return table(spark, [])


# --- source mix ---------------------------------------------------------------------------------

def test_sources_reach_their_target_weights(spark):
    names = ["big"] * 3000 + ["small"] * 300 + [None] * 300
    docs = table(spark, [f"t{k}" for k in range(3600)], source=names)
    mixed = mixing.mix_sources(docs, weights={"big": 1, "small": 2, None: 1}).collect()
    got = Counter(r["source"] for r in mixed)
    assert all(abs(got[s] / 3600 - w) < 0.04 for s, w in (("big", 0.25), ("small", 0.5), (None, 0.25)))
    copies = Counter(r["doc_id"] for r in mixed if r["source"] == "small")
    assert abs(np.var([copies[i] for i in range(3000, 3300)]) / 6 - 1) < 0.35      # Poisson: variance = mean
    assert [r["doc_id"] for r in mixed] != sorted(r["doc_id"] for r in mixed)
    again = mixing.mix_sources(docs, weights={"big": 1, "small": 2, None: 1}).collect()
    assert Counter(mixed) == Counter(again)


def test_rates_above_one_draw_and_unnamed_sources(spark):
    docs = table(spark, ["a"] * 100, source=["x"] * 2 + ["y"] * 98)
    mixed = mixing.mix_sources(docs, weights={"x": 1}, size=10).collect()          # 500 copies each
    assert {r["source"] for r in mixed} == {"x"} and abs(len(mixed) - 1000) < 150


def test_mixing_keeps_columns_and_takes_odd_rows(odd, empty):
    mixed = mixing.mix_sources(odd, size=20)
    assert mixed.columns == [*odd.columns, "copy_no"]
    assert {r["doc_id"] for r in mixed.collect()} == set(range(len(ODD_TEXTS)))
    assert mixing.mix_sources(empty).count() == 0


# --- vector search ------------------------------------------------------------------------------

def brute_search(rows, top=5):
    whole = {i: [int(np.floor(256 * float(x))) for x in v] for i, v in rows}
    return {q: sorted(((sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q),
                      key=lambda s: (-s[0], s[1]))[:top] for q in whole if q % 10 == 0}


@pytest.mark.parametrize("scale", [0.0, 2.0])
def test_search_equals_brute_force(spark, scale):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=6) * np.exp(scale * rng.normal())).astype(np.float32).tolist()) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 450)]                             # ties
    odd = [(900, None), (910, [1.0, None]), (920, [float("nan")] * 6), (930, [float("inf")] * 6), (None, [1.0] * 6)]
    vectors = spark.createDataFrame(rows + odd + rows[:20], "vec_id long, embedding array<float>")
    got = defaultdict(list)
    found = vector_search.search(vectors, F.col("vec_id") % 10 == 0, bucket=64).collect()
    for r in sorted(found, key=lambda r: r["rank"]):
        got[r["query_id"]].append((r["score"], r["vec_id"]))
    assert got == brute_search(rows)


def test_search_of_few_or_no_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    assert vector_search.search(spark.createDataFrame([], kind), F.lit(True)).count() == 0
    two = spark.createDataFrame([(0, [1.0]), (1, [2.0])], kind)
    assert [tuple(r) for r in vector_search.search(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 131072)]


# --- fingerprints -------------------------------------------------------------------------------

def test_fingerprints_of_edited_copies(odd, empty):
    texts = [t or "" for t in ODD_TEXTS]
    rows = {r["doc_id"]: r for r in merkle.fingerprint_edits(odd).collect()}
    for i, text in enumerate(texts):
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[(i + 1) % len(texts)][:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (rows[i]["fingerprint"] == rows[i]["edited_fingerprint"]) == (text == edited)
        assert 0 <= rows[i]["near_next"] <= 1 and rows[i]["n_chars"] == len(text)
    assert rows[10]["fingerprint"] == rows[11]["fingerprint"] and rows[10]["near_next"] == 1
    assert len({rows[i]["fingerprint"] for i in range(len(texts))}) == len(set(texts))
    assert merkle.fingerprint_edits(empty).count() == 0


def test_fingerprints_with_repeated_and_missing_ids(spark):
    docs = table(spark, ["a b", "a b", "c d", "e f"], ids=[1, 1, None, 1])
    assert merkle.fingerprint_edits(docs).count() == 4


def test_half_kept_texts_without_sentences_are_alike(spark):
    draw = random.Random(6)
    kinds = [lambda: " ".join(str(draw.randrange(10**6)) for _ in range(200)),
             lambda: "".join(chr(draw.randrange(0x4e00, 0x9000)) for _ in range(400)),
             lambda: "".join(draw.choice("abcdefghijklmnop0123456789") for _ in range(4000))]
    rows = merkle.fingerprint_edits(table(spark, [make() for make in kinds for _ in range(2)])).collect()
    for r in rows:
        if r["doc_id"] % 2 == 0:                                                   # followed by one of its kind
            assert 0.4 < r["near_edited"] < 0.6 and r["near_next"] < 0.1


def test_changed_paragraphs_are_located(spark):
    one = spark.createDataFrame([("a\nb\n\nc\nd", "a\nb\n\nC\nd")], "x string, y string")
    trees = one.select(merkle.hash_tree(F.col("x")).alias("x"), merkle.hash_tree(F.col("y")).alias("y"))
    assert trees.select(merkle.changed_paragraphs(F.col("x"), F.col("y"))).first()[0] == [2]


def test_texts_of_many_lines_take_seconds(spark):
    lines = [f"line {k}" for k in range(100_000)]
    one = spark.createDataFrame([("\n".join(lines), "\n".join(lines[:50_000] + lines[:40_000]))], "x string, y string")
    trees = one.select(merkle.hash_tree(F.col("x")).alias("x"), merkle.hash_tree(F.col("y")).alias("y"))
    start = time.monotonic()
    row = trees.select(F.size(merkle.changed_paragraphs(F.col("x"), F.col("y"))), merkle.likeness(F.col("x"), F.col("y"))).first()
    assert row[0] == 50_000 and 0.6 < row[1] < 0.7 and time.monotonic() - start < 30


# --- tokens -------------------------------------------------------------------------------------

def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_word_tokens_equal_the_library(odd, empty):
    tokenizer = library(bpe.TOKENIZER_FILE)
    for r in bpe.encode_documents(odd, keep_ids=True).collect():
        ids = tokenizer.encode(ODD_TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["n_tokens"] == len(ids)
        text = tokenizer.decode(ids, skip_special_tokens=False)
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert bpe.encode_documents(empty).count() == 0


def test_backtracking_equals_merging_on_random_words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE), encoding="utf-8") as file:
        encoder = bpe.BacktrackingBpe(file.read())
    tokenizer, draw = library(bpe.TOKENIZER_FILE), random.Random(0)
    for _ in range(3000):
        word = "".join(draw.choice("aaabeinrsthoz") for _ in range(draw.randint(1, 40)))
        assert encoder.encode_word(word) == tokenizer.encode(word, add_special_tokens=False).ids


def test_stored_tokens_equal_the_library(spark, odd, empty, scratch_dir):
    tokenizer = library(token_files.TOKENIZER_FILE)
    path = f"{scratch_dir}/tokens"
    token_files.write_tokens(odd, path, shard_tokens=50)
    rows, start, occurrences = {r["doc_id"]: r for r in token_files.read_documents(spark, path).collect()}, 0, 0
    for i, text in enumerate(ODD_TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        sum_ = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (rows[i]["start"], rows[i]["n_tokens"], rows[i]["ids_crc32"]) == (start, len(ids), sum_)
        start, occurrences = start + len(ids), occurrences + ids.count(13)
    assert token_files.count_token(spark, path, 13).first()[0] == occurrences
    assert token_files.tokenize_and_reread(empty).count() == 0


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 3000])
def test_wavelet_matrix_answers_like_the_plain_sequence(size):
    tokens = np.random.default_rng(size).integers(0, 40 if size % 2 else 65536, size).astype(np.uint16)
    matrix = WaveletMatrix.from_bytes(size, WaveletMatrix.of(tokens).to_bytes())
    assert (matrix.tokens() == tokens).all()
    for at in range(0, size, 97):
        token = int(tokens[at])
        assert matrix.token(at) == token and matrix.count(token, at) == (tokens[:at] == token).sum()
        assert matrix.find(token, matrix.count(token, at)) == at and matrix.find(token, matrix.count(token)) == -1


# --- shards -------------------------------------------------------------------------------------

def test_shards_are_gapless_and_move_only_into_a_new_one(spark, odd, empty):
    docs = table(spark, ["x"] * 2000)
    slots = defaultdict(list)
    for r in sharding.assign_shards(docs, shards=7).collect():
        slots[r["shard"]].append((r["doc_id"], r["slot"]))
        assert r["grown_shard"] in (r["shard"], 7)
    assert set(slots) == set(range(7))
    assert all([s for _, s in sorted(v)] == list(range(len(v))) for v in slots.values())
    for r in sharding.assign_shards(odd).collect():
        text = (ODD_TEXTS[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
    assert sharding.assign_shards(empty).count() == 0


def test_jump_hash_of_one_key_at_a_time():
    def one(key, shards):
        shard, jump = -1, 0
        while jump < shards:
            shard, key = jump, (key * 2862933555777941757 + 1) % 2**64
            jump = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
        return shard

    keys = np.array([0, 1, -1, 2**62, -2**63, 12345], np.int64)
    assert sharding.jump_hash(keys, 40).tolist() == [one(int(k) % 2**64, 40) for k in keys]


# --- near-duplicates ----------------------------------------------------------------------------

def brute_groups(prints, radius=4):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("block", [4, 4096])
def test_links_connect_what_brute_force_connects(spark, block):
    draw = random.Random(3)
    prints = {0, 2**64 - 1}
    for _ in range(40):
        at = draw.getrandbits(64)
        for _ in range(12):
            prints.add(at)
            for _ in range(draw.randint(1, 6)):
                at ^= 1 << draw.randrange(64)
    prints = sorted(prints)
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "print long"), block=block)
    roots = {r["node"]: r["root"] for r in connected(links).collect()}
    got = [roots.get(p, p) for p, in signed]
    expected = brute_groups(prints)
    assert len(set(zip(got, expected))) == len(set(got)) == len(set(expected))


def test_near_duplicate_groups_of_odd_rows(spark, odd, empty):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(odd).collect()}
    assert [rows[i]["component_id"] for i in (0, 1, 2, 5, 11)] == [0, 0, 0, 4, 10]
    assert rows[0]["fingerprint"] == "0" * 16
    kept = simhash.drop_near_duplicates(odd.union(odd))
    assert kept.columns == odd.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in rows.values()})
    assert simhash.near_duplicates(empty).count() == simhash.drop_near_duplicates(empty).count() == 0
    assert simhash.near_duplicates(table(spark, ["a", "a"], ids=[None, None])).count() == 2


def test_one_document_of_each_group_stays_without_or_with_shared_ids(spark):
    draw = random.Random(4)
    texts = [" ".join(str(draw.random()) for _ in range(20)) for _ in range(30)]
    docs = table(spark, texts * 2, ids=[None] * 10 + [7] * 10 + [*range(10)] + [None] * 10 + [7] * 10 + [3] * 10)
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)
    assert {texts.index(r["text"]): r["doc_id"] for r in kept} == dict(
        enumerate([None] * 10 + [7] * 10 + [min(k, 3) for k in range(10)]))


def test_every_character_has_the_librarys_ids():
    theirs = library("word_bpe_49k.json")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        ours = bpe.BacktrackingBpe(file.read())
    every = [chr(c) for c in [*range(0xd800), *range(0xe000, 0x33500)]]
    for k in range(0, len(every), 50):
        text = " ".join(f"a{c}b {c}1" for c in every[k:k + 50])
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids, k


# --- pages --------------------------------------------------------------------------------------

ARTICLE = "<html><body><nav><li>Menu</nav><div class='side{n}'><p>{side}</div><div class='post post-{n}'><h1>T &amp; t</h1>" \
          "<p>{text}<p>two<br>lines <span class=ad>buy</span></div><div id='comments'><p>me too</div><footer>f</footer>"


def test_hosts_agree_on_the_main_container(spark, empty):
    pages = [(n, "http://h.example/a", ARTICLE.format(n=n, side="x", text="long text " * 30)) for n in range(5)]
    pages += [(5, "http://h.example/b", ARTICLE.format(n=5, side="unmarked links " * 20, text="short")),
              (6, None, "<p>No host"), (7, "http://e.example", None), (8, "http://e.example", ""),
              (9, "::", "plain &lt;text&gt;"), (10, "http://o.example", "<script>'</p>'</script><!-- never ended")]
    rows = {r["page_id"]: r for r in html_text.extract_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows[5]["text"] == "T & t\n\nshort\n\ntwo lines"
    assert rows[0]["text"].startswith("T & t\n\nlong text long") and rows[0]["n_chars"] == len(rows[0]["text"])
    assert [rows[i]["text"] for i in range(6, 11)] == ["No host", "", "", "plain <text>", ""]


def page_texts(spark, *pages):
    rows = [(n, "http://h.example/", html) for n, html in enumerate(pages)]
    found = html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r["text"] for r in found.orderBy("page_id").collect()]


@pytest.mark.parametrize("tag", ["article", "div class=post"])
def test_headline_lead_and_end_around_the_main_container_are_kept(spark, tag):
    page = f"<body><div class=box><p>Elsewhere</div><{tag}><h1><a href=x>Title</a></h1><p>lead</p>" \
           f"<div class=entry-content><p>{'long ' * 50}</p></div><p>end</p></{tag.split()[0]}><p>imprint</body>"
    assert page_texts(spark, page)[0].split("\n\n") == ["Title", "lead", ("long " * 50).strip(), "end"]


def test_page_of_another_layout_goes_by_its_own_vote(spark):
    usual = "<body><div class=side><p>{}</div><div class=main-text><p>{}</div>"
    other = "<body><div class=side><p>{}</div><div class=main-text><p>Intro</div><div class=gallery><p>{}</div>"
    side, text = "unmarked links " * 20, "long text " * 20
    texts = page_texts(spark, *[usual.format("x", text)] * 4, usual.format(side, "short"), other.format(side, text))
    assert texts[4] == "short" and text.strip() in texts[5] and "unmarked" not in texts[5]


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "with-sidebar", "noSidebar"])
@pytest.mark.parametrize("tag", ["main", "article", "div"])
def test_wrappers_named_after_a_sidebar_keep_their_article(name, tag):
    page = html_text.parse(f"<body><p>Site</p><div class='{name}'><{tag}><p>{'text ' * 9}</{tag}><div class=sidebar>Ads"
                           f"</div></div><div id=comments><article class=comment>{'me too ' * 5}</article></div>")
    assert [text for text, *_ in page.blocks] == ["Site", ("text " * 9).strip()]


# --- licences and languages ---------------------------------------------------------------------

def test_license_pruning_loses_nothing(odd, empty, spark):
    texts = [t for _, t in licenses.TEMPLATES]
    texts += ["All rights reserved.", "Released under the  M.I.T. license", "An essay.\nLicensed under CC BY-NC 4.0.\nEnd"]
    scanner = licenses.LicenseScanner()
    for text in texts[:len(licenses.TEMPLATES)]:
        for cut in range(0, 12, 3):
            part = " ".join(text.split()[cut:])
            pairs = licenses.word_pairs(part)
            best = max(licenses.dice(pairs, licenses.word_pairs(t)) for _, t in licenses.TEMPLATES)
            found = scanner.best(part)
            assert (found is not None) == (best >= licenses.SIMILARITY) and (not found or found[1] == best)
    rows = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(table(spark, texts)).collect()}
    n = len(licenses.TEMPLATES)
    assert rows[0] == ["MIT"] and rows[n] == [] and rows[n + 2] == ["CC-BY-NC-4.0"]
    assert all(not r["licenses"] for r in licenses.scan_licenses(odd).collect())
    assert licenses.scan_licenses(empty).count() == 0


GNU_NOTICE = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as " \
             "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."


@pytest.mark.parametrize("text, names", [
    (GNU_NOTICE.format("program", "", "2"), ["GPL-2.0"]), (GNU_NOTICE.format("library", "Lesser ", "2.1"), ["LGPL-2.1"]),
    (GNU_NOTICE.format("program", "Affero ", "3"), ["AGPL-3.0"]), (GNU_NOTICE.format("program", "", "1"), []),
    ("This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License. To view a copy of this "
     "license, visit http://creativecommons.org/licenses/by-sa/4.0/.", ["CC-BY-SA-4.0"]),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
     "conditions are met:\n\n2. Redistributions in binary form must reproduce the above copyright notice.", ["BSD-2-Clause"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"])])
def test_near_equal_licenses_are_told_apart(text, names):
    assert [name for name, *_ in licenses.LicenseScanner().scan(text)] == names


def test_notices_inside_a_line_are_found():
    scan = licenses.LicenseScanner().scan
    assert [*scan("Copyright (c) 2020 Jane Doe. Released under the MIT License.")] == [("MIT", 1.0, "Released under the MIT License")]
    text = "An essay on trees. " * 300
    assert [n for n, *_ in scan(f"{text}{GNU_NOTICE.format('program', '', '3')} {text}Licensed under CC BY-SA 4.0. {text}")] == [
        "GPL-3.0", "CC-BY-SA-4.0"]


def test_languages_of_held_out_documents(spark, odd, empty):
    draw = random.Random(5)
    words = {"en": "the of and with that this from have been which".split(), "de": "der die und mit dass nicht ein auch wird über".split(),
             "fr": "le la et avec que dans pour une est été".split()}
    langs = [draw.choice([*words]) for _ in range(300)]
    texts = [" ".join(draw.choices(words[lang], k=12)) for lang in langs]
    rows = lang_id.evaluate_identification(table(spark, texts, lang=langs)).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    tested = [r for r in rows if r["held_out"]]
    assert sum(r["lang_pred"] == langs[r["doc_id"]] for r in tested) >= 0.98 * len(tested)
    assert all(0 <= r["score"] <= 1 for r in rows)
    untrained = lang_id.evaluate_identification(odd).collect()
    assert len(untrained) == len(ODD_TEXTS) and {r["lang_pred"] for r in untrained} == {"und"}
    assert lang_id.evaluate_identification(empty).count() == 0


def test_training_sample_takes_copies_one_by_one(spark):
    docs = table(spark, ["copied text"] * 1000 + [f"text {k}" for k in range(2000)], lang=["en"] * 3000)
    texts = [r["text"] for r in lang_id.training_sample(docs, most=600).collect()]
    assert 500 < len(texts) < 700 and 130 < texts.count("copied text") < 270


# --- order and pipeline -------------------------------------------------------------------------

def test_in_order_numbers_rows_across_partitions(spark):
    rows = common.in_order(spark.range(1000).selectExpr("999 - id as id"), "id")
    assert [r["id"] for r in rows.orderBy("part", "row").collect()] == list(range(1000))


def test_pipeline_stages_keep_columns(spark, odd):
    import corpus_pipeline

    docs = odd.withColumn("lang", F.lit("en"))
    for name, stage in corpus_pipeline.STAGES:
        last, docs = docs, common.saved(stage(spark, docs, ""), "stage")
        if name != "tokens":
            assert docs.columns == last.columns
        if name == "language":
            assert docs.count() == len([t for t in ODD_TEXTS if t and any(c.isalpha() for c in t)])


def test_corpus_without_labels_keeps_texts_with_letters(spark, odd):
    import corpus_pipeline

    kept = corpus_pipeline.keep_known_languages(spark, odd, "").collect()
    assert [r["doc_id"] for r in kept] == [k for k, t in enumerate(ODD_TEXTS) if t and any(c.isalpha() for c in t)]


@pytest.mark.parametrize("page, text", [
    ("<p>Kept</p><img " + "a='x' b=\"y\" " * 200, "Kept"), ("<p>Kept</p>" + "<a b='" * 50_000, "Kept"),
    ("<p>Kept</p>" + "<!x" * 50_000, "Kept"), ("<div>" * 5_000 + "Kept", "Kept"),
    ("<div>x" * 5_000, "\n\n".join("x" * 5_000))])
def test_cut_off_and_deeply_nested_pages_take_no_time(page, text):
    start = time.monotonic()
    assert html_text.main_text(html_text.parse(page), None) == text
    assert time.monotonic() - start < 2


def test_article_parts_named_after_their_text_stay():
    page = """<article><h1>Title</h1><h2 id="related-work">Related work</h2><section id="search-algorithms"><p>Trees</p>
        </section><p class="share-price">Shares rose</p><h2 class="social-history">Social history</h2>
        <div class="related-posts">More</div><div id="comments-list">Nice!</div><p class="ad">Buy</p><p>End</p></article>"""
    assert html_text.main_text(html_text.parse(page), None).split("\n\n") == [
        "Title", "Related work", "Trees", "Shares rose", "Social history", "End"]


def test_groups_of_near_duplicates_do_not_pass_through_the_driver(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "e f g h i")], "doc_id long, text string")
    for found in (simhash.near_duplicates(docs), simhash.drop_near_duplicates(docs)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
