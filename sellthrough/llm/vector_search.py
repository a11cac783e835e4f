"""Exact top-k search by inner product over vectors grouped by length.

Vectors are sorted by length and cut into buckets, so that vectors in a bucket are about equally
long.  A query first meets the bucket of the longest vectors; its k-th best product there is a
score that every further result has to reach.  For each other bucket this becomes a smallest
cosine.  Where even the longest vector cannot reach it the bucket is skipped; otherwise the
bucket is narrowed to the vectors that are long enough, or to those whose value at the query's
strongest coordinate allows the cosine, whichever leaves fewer, and their products are computed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from sellthrough.llm.common import in_order, running_before, saved

SCALE = 256
TOP = 5
BUCKET = 2048          # vectors of a bucket
QUERY_BLOCK = 2048     # about as many queries are compared with a bucket at a time
EXACT = float(1 << 53)
RESULT = "query_id long, vec_id long, score long"


def whole_components(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; null if any is null or not finite."""
    x = vector.cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(usable, F.transform(x, lambda v: F.floor(v * scale)))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    if all(len(r) == width for r in rows):
        return np.stack(rows.to_list()).astype(np.int64)
    out = np.zeros((len(rows), width), np.int64)
    for k, row in enumerate(rows):
        out[k, :len(row)] = row
    return out


def _best(query: int, ids: np.ndarray, scores: np.ndarray, top: int) -> list[tuple[int, int, int]]:
    """The ``top`` largest scores of vectors other than the query's, ties to smaller ids."""
    other = ids != query
    ids, scores = ids[other], scores[other]
    if len(scores) > top:
        least = np.partition(scores, len(scores) - top)[len(scores) - top]
        ids, scores = ids[scores >= least], scores[scores >= least]
    order = np.lexsort((ids, -scores))[:top]
    return [(query, int(i), int(s)) for i, s in zip(ids[order], scores[order])]


def _search(vectors: pd.DataFrame, queries: pd.DataFrame, top: int) -> pd.DataFrame:
    """Best products of a block of queries within one bucket, given the score each has to reach."""
    if vectors.empty or queries.empty:
        return pd.DataFrame(columns=["query_id", "vec_id", "score"]).astype("int64")
    width = max(vectors["vector"].map(len).max(), queries["vector"].map(len).max())
    vectors = vectors.sort_values("length", ascending=False, kind="stable")
    ids, lengths = vectors["vec_id"].to_numpy(), vectors["length"].to_numpy()
    points, asked = _matrix(vectors["vector"], width), _matrix(queries["vector"], width)
    longest = lengths[0]
    if longest * queries["length"].max() < EXACT:       # then sums of doubles are exact, and faster
        points, asked = points.astype(np.float64), asked.astype(np.float64)
    directions = points / np.maximum(lengths, 1.0)[:, None]
    by_coordinate: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    rows = []
    for query, length, floor, q in zip(queries["query_id"], queries["length"], queries["floor"], asked):
        chosen = slice(None)
        if floor > 0:
            reach = floor * (1 - 1e-9)                  # rounding never loses a result
            cosine = reach / max(longest * length, 1e-300)
            if cosine > 1:
                continue
            long_enough = int(np.searchsorted(-lengths, -reach / length, side="right"))
            at = int(np.argmax(np.abs(q)))
            if at not in by_coordinate:
                order = np.argsort(directions[:, at], kind="stable")
                by_coordinate[at] = order, directions[order, at]
            order, values = by_coordinate[at]
            strongest = q[at] / length
            spread = np.sqrt((1 - cosine ** 2) * max(0.0, 1 - strongest ** 2)) + 1e-9
            # A direction with at least this cosine differs from the query's in a bounded way.
            low = -1.0 if -strongest >= cosine else strongest * cosine - spread
            high = 1.0 if strongest >= cosine else strongest * cosine + spread
            first, last = np.searchsorted(values, low - 1e-9), np.searchsorted(values, high + 1e-9, side="right")
            chosen = slice(long_enough) if long_enough <= last - first else order[first:last]
        scores = (points[chosen] @ q).astype(np.int64)
        rows.extend(_best(int(query), ids[chosen], scores, top))
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")


def search(vectors: DataFrame, is_query: Column, id: str = "vec_id", vector: str = "embedding",
           top: int = TOP, bucket: int = BUCKET) -> DataFrame:
    """The ``top`` vectors with the largest inner product for each row that ``is_query`` selects.

    Every other row is a candidate.  Components are multiplied by 256 and rounded down first.
    Returns query_id, rank (from 1), vec_id and score, ties to the smaller id.  Vectors that are
    null or hold null or non-finite components take no part, nor do rows without an id.  Shorter
    vectors count as filled up with zeros, and exact repeats of a row as one.  Queries with fewer
    candidates have fewer results.
    """
    rows = (vectors.select(F.col(id).cast("long").alias("vec_id"), whole_components(F.col(vector)).alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asked"))
            .where("vec_id is not null and vector is not null").distinct())
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    placed = in_order(rows.withColumn("length", F.sqrt(squares)).withColumn("shortness", -F.col("length")),
                      "shortness", "vec_id")
    parts = running_before(placed.groupBy("part").agg(F.count("*").alias("rows")), "part", "rows")
    number = F.floor((F.col("row") + F.col("before")) / bucket).cast("int")
    numbered = placed.join(F.broadcast(parts.select("part", "before")), "part").withColumn("bucket", number)
    buckets = numbered.select("vec_id", "vector", "length", "bucket")

    size = placed.agg(F.count("*"), F.count_if("asked")).first()
    last, blocks = size[0] // bucket, -(-size[1] // QUERY_BLOCK)
    queries = placed.where("asked").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("vector"), F.col("length").alias("length"),
        F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))).cast("int").alias("block"))

    def compared(part: DataFrame, asked: DataFrame) -> DataFrame:
        # Each bucket meets each block of queries in a group of its own, of bounded size.
        sent = part.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1)))))
        key = ["bucket", "block"]
        return sent.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(
            lambda points, q: _search(points, q, top), RESULT)

    first = saved(compared(buckets.where("bucket = 0"), queries.selectExpr("*", "0 as bucket", "0L as floor")), "longest")
    floors = (first.groupBy("query_id").agg(F.count("*").alias("found"), F.min("score").alias("floor"))
              .where(F.col("found") == top).select("query_id", "floor"))
    rest = queries.join(floors, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(0)))
    found = first
    if last:
        rest = rest.withColumn("bucket", F.explode(F.sequence(F.lit(1), F.lit(last))))
        found = first.union(compared(buckets.where("bucket > 0"), rest))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))
