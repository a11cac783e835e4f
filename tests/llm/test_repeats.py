"""Runs of repeated words against a brute-force search.  All texts are made up for the tests."""

from __future__ import annotations

import random

from sellthrough.llm.repeats import find_runs, find_word_runs, summarise_runs


def brute_runs(words, least):
    found, seen = [], set()
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            start = at - period
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            if at - start >= max(least, 2 * period) and (start, at) not in seen:
                seen.add((start, at))                       # a shorter period was found before
                found.append((start, at - start, period))
            at += 1
    return sorted(found)


def test_runs_equal_brute_force():
    rng = random.Random(7)
    for _ in range(3000):
        words = [rng.randrange(rng.choice((1, 2, 3, 5))) for _ in range(rng.randrange(70))]
        if words and rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randrange(1, 20)
            words[start:] = [words[min(start + k % period, len(words) - 1)] for k in range(len(words) - start)]
        for least in (2, 12):
            assert find_word_runs(words, least) == brute_runs(words, least), words


def test_runs_of_texts(spark):
    chorus = " ".join(["la la li"] * 5)
    texts = [None, "", " \n\t", "one two", f"so they sang\n{chorus} and left", "na " * 30_000, "a\xa0b " * 12, "x " * 11]
    docs = spark.createDataFrame([(k % 7, t, "clash", 1) for k, t in enumerate(texts)],
                                 "doc_id int, text string, runs string, n_words int")
    rows = find_runs(docs).collect()
    assert [r["n_words"] for r in rows] == [0, 0, 0, 2, 20, 30_000, 12, 11]
    assert [[tuple(run) for run in r["runs"]] for r in rows] == [
        [], [], [], [], [(3, 15, 3)], [(0, 30_000, 1)], [(0, 12, 1)], []]
    assert [r["collapsed"] for r in rows[3:7]] == ["one two", "so they sang la la li and left", "na", "a\xa0b"]


def test_summary_names_the_longest_run(spark):
    text = " ".join(["a b"] * 6 + ["x"] + ["c d e f"] * 3 + ["y"] + ["g"] * 20)
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    one, none = summarise_runs(find_runs(docs)).collect()
    assert (one["n_runs"], one["start"], one["length"], one["period"], one["exponent_milli"]) == (3, 26, 20, 1, 20_000)
    assert none["n_runs"] == 0 and none["start"] is None and none["runs_sha256"] == none["collapsed_sha256"]
    assert summarise_runs(find_runs(docs.limit(0))).count() == 0
