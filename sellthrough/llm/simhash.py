"""Find near-duplicate documents whose SimHash fingerprints differ in few bits.

Pairs are found by covering locality-sensitive hashing.  Each of the 64 bit positions has a
vector of ``radius + 1`` bits, and each non-zero vector ``v`` of that length gives a mask that
keeps the positions whose vector has an odd product with ``v``.  For any ``radius`` positions
some ``v`` has even products with all of them, so two fingerprints that differ only there are
equal under its mask: every pair within the radius meets in some table, with certainty.

Tables with a row per fingerprint are joined by merging, so none of them passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType

from sellthrough.llm.common import others, saved
from sellthrough.operators.components import connected

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
RADIUS = 4
CHUNK = 1 << 16        # shingles whose bits are counted at a time
BLOCK = 4096           # most fingerprints of one bucket that a task compares at a time


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as an unsigned 64-bit number; 0 without words."""
    found = (text or "").encode("utf-8", "replace").lower().split()   # A-Z and ASCII white space only
    if not found:
        return 0
    if len(found) <= words:
        shingles = iter([b" ".join(found)])
    else:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
    total = max(1, len(found) - words + 1)
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), np.uint64, total)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, total, CHUNK):
        bits = np.unpackbits(hashes[start:start + CHUNK].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view(np.uint64)[0])


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Bit masks under one of which any two numbers within the radius are equal."""
    vectors = (1 << radius + 1) - 1
    return [sum(1 << bit for bit in range(BITS) if ((bit % vectors + 1) & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _forest(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected within the radius: at most one fewer than prints."""
    links, left = [], prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= radius
            if near.any():
                links.extend((int(at), int(x)) for x in left[near])
                reached.extend(left[near])
                left = left[~near]
    return links


def _bucket_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal (mask_no, masked, part); a run may span batches."""
    held: tuple[np.ndarray, np.ndarray] | None = None

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        sizes = np.diff(np.r_[starts, len(keys)])
        pairs = starts[sizes == 2]                      # most buckets; compared all at once
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= radius]
        found = [np.stack([prints[pairs], prints[pairs + 1]], axis=1)]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            if more := _forest(prints[start:start + size], radius):
                found.append(np.array(more, np.uint64))
        a, b = np.concatenate(found).view(np.int64).T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)], axis=1)
        prints = batch.column(3).to_numpy(zero_copy_only=False).view(np.uint64)   # signed bits count by magnitude
        if held:
            keys, prints = np.concatenate([held[0], keys]), np.concatenate([held[1], prints])
        if not len(keys):
            continue
        last = int(np.argmax((keys == keys[-1]).all(axis=1)))   # the run may go on in the next batch
        held = keys[last:], prints[last:]
        if last:
            yield links(keys[:last], prints[:last])
    if held:
        yield links(*held)


def near_links(prints: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) between different fingerprints that connect all within the radius.

    Takes different fingerprints in a column ``print``.  Two fingerprints are connected through
    the links if and only if they are through pairs within the radius; a group's pairs are not
    all listed.  Buckets above ``block`` fingerprints are dealt into blocks and every two
    blocks are compared in a task of their own, so nothing is skipped and no task holds more.
    """
    tables = F.array(*[F.struct(F.lit(k).alias("mask_no"), F.lit(m - (1 << 64) if m >> 63 else m).alias("mask"))
                       for k, m in enumerate(covering_masks(radius))])
    keyed = (prints.select("print", F.explode(tables).alias("table"))
             .select(F.col("table.mask_no").alias("mask_no"), "print",
                     F.col("print").bitwiseAND(F.col("table.mask")).alias("masked")))
    shared = keyed.groupBy("mask_no", "masked").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / F.lit(block // 2)).cast("int")
    met = (keyed.join(shared.hint("merge"), ["mask_no", "masked"])
           .withColumn("blocks", F.when(F.col("size") > block, blocks).otherwise(1))
           .withColumn("own", F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")))
    # Block i meets block j in part (i, j), i < j; a bucket of one block is a part by itself.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    parts = (met.select("mask_no", "masked", "print", "blocks", "own", other)
             .where("blocks = 1 or own <> other")
             .select(F.col("mask_no").cast("long").alias("mask_no"), "masked",
                     (F.least("own", "other").cast("long") * F.col("blocks") + F.greatest("own", "other")).alias("part"),
                     "print"))
    key = ["mask_no", "masked", "part"]
    return (parts.repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(partial(_bucket_links, radius=radius), "a long, b long").distinct())


def _fingerprints(words: int):
    @F.pandas_udf(LongType())
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return prints


def _rooted(printed: DataFrame, least: Column, radius: int) -> DataFrame:
    """Per different fingerprint its group's root, and the least of something among its own rows."""
    groups = saved(printed.groupBy("print").agg(least.alias("least")), "different-fingerprints")
    roots = connected(near_links(groups.select("print"), radius))
    return (groups.join(roots.hint("merge"), groups["print"] == roots["node"], "left")
            .select("print", "least", F.coalesce("root", "print").alias("root")))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text",
                    words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns the id, fingerprint (16 hex digits) and component_id: the smallest id among all
    documents reachable through fingerprints that differ in at most ``radius`` bits.  One row
    per input row.  Null, empty and blank texts have fingerprint zero and are linked like any
    other.  Rows without an id are grouped too; a group without any id has a null component_id.
    """
    printed = saved(docs.select(F.col(id).alias("id"), _fingerprints(words)(text).alias("print")), "fingerprints")
    rooted = _rooted(printed, F.min("id"), radius)
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = saved(rooted.select("print", "root").join(least.hint("merge"), "root").select("print", "component_id"), "labels")
    return printed.join(labels.hint("merge"), "print").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text",
                         words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: exactly one row of each group.

    Keeps all columns.  The row with the smallest id stays, and of rows that share it the one whose
    text has the smallest hash.  Rows without an id stay only in groups where no row has one.
    """
    printed = saved(docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("hash"),
                                _fingerprints(words)(text).alias("print")), "fingerprints")
    rooted = _rooted(printed, F.min(F.struct(F.isnull("id").alias("missing"), "id", "hash")), radius)
    first = rooted.groupBy("root").agg(F.min("least").alias("first"))
    kept = first.select(F.struct("first.id", F.coalesce("first.hash", F.lit(0)).alias("hash")).alias("kept"))
    # Equal texts are in one group, so id and hash name a group's row.  Structs with a null id are
    # equal to each other, so the texts are shuffled by one key only.
    doc = docs.select(F.struct("*").alias("doc"))
    own = F.struct(F.col("doc")[id].alias("id"), F.xxhash64(F.col("doc")[text]).alias("hash"))
    return (doc.withColumn("own", own).join(kept.hint("merge"), F.col("own") == F.col("kept"), "left_semi")
            .dropDuplicates(["own"]).select(*others(docs)))
