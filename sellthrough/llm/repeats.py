"""Find stretches of words that repeat with a fixed period, in one pass over each text.

Words are appended one at a time.  Every completed block of 1, 2, 4, 8, ... words gets a catcher that
waits for the block's words to come again.  The first half of any square (a passage followed by
itself) with period q holds a whole block of at least a quarter of q words, so that block's catcher
sees the second half pass.  The match is then extended to the left by comparing words, and to the
right as words are appended.  Squares of one period that touch merge into one run.

A window of words is compared with a block by hash first, and only while its last half has been
some block before, so ordinary prose costs a few look-ups a word.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

# Python workers receive this code with the task and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_WORDS = 12          # shorter runs are ordinary language ("very, very, very")
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
MOD = (1 << 61) - 1
BASE = 0x1F3D5B79A2C4E68
ROWS_AT_A_TIME = 256


class RunCatcher:
    """Runs of a sequence of whole numbers that grows at its end."""

    def __init__(self, min_words: int = MIN_WORDS):
        self.min_words = min_words
        self.words: list[int] = []
        self.hashes, self.powers = [0], [1]             # of each prefix; BASE ** k
        self.blocks: list[list[int]] = []               # by level: the hash of each completed block
        self.known: list[set[int]] = []                 # the same hashes, for look-up
        self.open: dict[int, int] = {}                  # period: start of the stretch that still has it
        self.runs: list[tuple[int, int, int]] = []      # start, length, period

    def append(self, word: int) -> None:
        words, hashes, powers = self.words, self.hashes, self.powers
        last = len(words)
        words.append(word)
        hashes.append((hashes[last] * BASE + word + 1) % MOD)
        powers.append(powers[last] * BASE % MOD)
        for period in [q for q in self.open if words[last - q] != word]:
            self._close(period, last)

        size, level, end = 1, 0, last + 1
        while level < len(self.blocks):
            start = end - size
            window = (hashes[end] - hashes[start] * powers[size]) % MOD
            if window not in self.known[level]:
                break
            # Of this level's catchers, the two whose distance is 2 * size - 1 to 4 * size - 2.
            nearest = (start + 1) // size - 2
            for block in (nearest, nearest - 1):
                if block >= 0 and self.blocks[level][block] == window:
                    self._catch(block * size, start, size)
            size, level = 2 * size, level + 1

        size, level = 1, 0
        while end % size == 0:
            if level == len(self.blocks):
                self.blocks.append([])
                self.known.append(set())
            block = (hashes[end] - hashes[end - size] * powers[size]) % MOD
            self.blocks[level].append(block)
            self.known[level].add(block)
            size, level = 2 * size, level + 1

    def _catch(self, block: int, start: int, size: int) -> None:
        """Open the stretch in which the words at ``block`` come again at ``start``."""
        period, words = start - block, self.words
        if period in self.open or any(period % q == 0 and since <= block for q, since in self.open.items()):
            return                                      # known, or a multiple of a shorter period
        if words[block:block + size] != words[start:start + size]:
            return
        while block and words[block - 1] == words[block - 1 + period]:
            block -= 1
        self.open[period] = block

    def _close(self, period: int, end: int) -> None:
        start = self.open.pop(period)
        if end - start >= max(self.min_words, 2 * period):
            self.runs.append((start, end - start, period))

    def finish(self) -> list[tuple[int, int, int]]:
        """All runs, by start and period, once the last word is appended."""
        for period in list(self.open):
            self._close(period, len(self.words))
        return sorted(self.runs)


def find_word_runs(words: Iterable, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run among the words of one text."""
    numbers: dict = {}
    codes = [numbers.setdefault(w, len(numbers)) for w in words]
    # A run repeats at least min_words / 2 words in a row; most texts repeat no such passage.
    span = -(-min_words // 2)
    if len(codes) < min_words:
        return []
    spans = np.zeros(len(codes) - span + 1, np.uint64)
    array = np.array(codes, np.uint64)
    for k in range(span):
        spans = spans * np.uint64(0x9E3779B97F4A7C15) + array[k:k + len(spans)]
    if len(np.unique(spans)) == len(spans):
        return []
    catcher = RunCatcher(min_words)
    for code in codes:
        catcher.append(code)
    return catcher.finish()


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without the repeats: of each run only its first period stays."""
    kept, covered = [], 0
    for start, length, period in sorted((s + q, n - q, q) for s, n, q in runs):
        kept.extend(words[covered:start])
        covered = max(covered, start + length)
    return kept + words[covered:]


def _search(min_words: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(first, ROWS_AT_A_TIME)
                counts, found, texts = [], [], []
                for text in part.column(1).cast(pa.binary()):
                    words = (text.as_py() or b"").split()
                    runs = find_word_runs(words, min_words)
                    counts.append(len(words))
                    found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                    texts.append(b" ".join(collapse(words, runs)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(found, kind),
                     pa.array(texts, pa.binary()).cast(pa.string())],
                    names=[batch.schema.names[0], "n_words", "runs", "collapsed"])

    return search


def find_runs(docs: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of repeated words in every text, and the text without the repeats.

    Words are separated by ASCII white space.  A run is a longest stretch of words in which every
    word equals the one ``period`` words before it, with the shortest such period, at least two
    periods and ``min_words`` words long.  Returns the id, n_words, runs (start, length, period in
    words, by start and period) and collapsed: the words joined by single spaces, with only the first
    period of each run.  One row per input row, repeated ids included; null and empty texts have no
    words, no runs and an empty collapsed text.  Other columns are ignored.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, runs {RUNS}, collapsed string"
    return rows.mapInArrow(_search(min_words), schema).withColumnRenamed("id", id)


def summarise_runs(found: DataFrame, id: str = "doc_id") -> DataFrame:
    """One row per text of ``find_runs``: the number of runs, the longest one, and checksums.

    start, length, period and exponent_milli (thousandths of a period) describe the longest run,
    of equals the first and then the one with the shortest period; they are null without runs.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    length = -F.col("longest.less")
    return found.withColumn("longest", longest).select(
        id, F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        length.alias("length"), F.col("longest.period").alias("period"),
        F.expr("-longest.less * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")
