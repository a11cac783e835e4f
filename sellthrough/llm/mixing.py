"""Mix the sources of a corpus to target weights by repeating and thinning documents.

A source that should make up the share ``w`` of the result but has the share ``s`` of the
corpus needs ``w / s`` copies of each document on average.  Each document gets a
Poisson-distributed number of copies with that mean, drawn by inverting the distribution at a
number hashed from the document's id, so a re-run gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sellthrough.llm.common import others, saved

SQUARE_ROOT = 0.5     # default flattening: a source's weight is the square root of its size
LARGEST_MEAN = 8.0    # larger means are drawn as a sum of draws with at most this mean
OUTCOMES = 64         # a draw of mean 8 exceeds 63 with a probability below 1e-30


def repetition_rates(docs: DataFrame, source: str = "source", weights: dict | None = None,
                     size: float = 1.0, flattening: float = SQUARE_ROOT) -> DataFrame:
    """One row per source: documents, target_weight (adds up to 1) and rate, the mean copies.

    ``weights`` gives relative target weights by source name, None standing for documents
    without a source; sources it does not name get no copies.  Without it, a source weighs its
    number of documents to the power ``flattening``.  ``size`` is the size of the result as a
    multiple of the corpus.
    """
    counts = docs.groupBy(F.col(source).alias("name")).agg(F.count("*").alias("documents"))
    if weights is None:
        weight = F.pow(F.col("documents").cast("double"), F.lit(float(flattening)))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("name").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    weighed = saved(counts.withColumn("weight", weight), "source-counts")
    total = weighed.agg(F.sum("weight").alias("weight"), F.sum("documents").alias("documents"))
    share = F.coalesce(F.try_divide("weight", total.select("weight").scalar()), F.lit(0.0))
    wanted = share * total.select("documents").scalar() * F.lit(float(size))
    return weighed.select("name", "documents", share.alias("target_weight"),
                          (wanted / F.col("documents")).alias("rate"))


def _distribution(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson variable."""
    start = F.struct(F.exp(-mean).alias("p"), F.lit(0.0).alias("sum"),
                     F.array().cast("array<double>").alias("all"))

    def add(so_far: Column, k: Column) -> Column:
        reached = so_far["sum"] + so_far["p"]
        return F.struct((so_far["p"] * mean / (k + 1)).alias("p"), reached.alias("sum"),
                        F.concat(so_far["all"], F.array(reached)).alias("all"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(OUTCOMES - 1)), start, add, lambda x: x["all"])


def _uniform(*parts: Column) -> Column:
    """A number in (0, 1) hashed from the parts."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
                weights: dict | None = None, size: float = 1.0,
                flattening: float = SQUARE_ROOT, seed: int = 0) -> DataFrame:
    """The corpus mixed to target weights, in random order.

    Returns all columns of ``docs`` and ``copy_no`` (from 1), one row per copy; an input column
    of that name is replaced.  Documents without a source form a source of their own.  Rows
    that share an id get the same number of copies; rows without an id are drawn by their text.
    An empty corpus gives an empty result.  See ``repetition_rates`` for the weights.
    """
    rates = repetition_rates(docs, source, weights, size, flattening)
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    rates = saved(rates.select("name", draws.alias("draws"), "rate").select(
        "name", "draws", _distribution(F.col("rate") / F.col("draws")).alias("reached")), "rates")

    doc = F.col("doc")
    key = F.xxhash64(F.lit(seed), doc[id], F.when(doc[id].isNull(), doc[text]))

    def draw(so_far: Column, k: Column) -> Column:
        u = _uniform(F.col("key"), k)
        return so_far + F.size(F.filter("reached", lambda x: x <= u))

    drawn = (docs.select(F.struct("*").alias("doc")).withColumn("key", key)
             .join(rates, doc[source].eqNullSafe(F.col("name")))
             .withColumn("copies", F.aggregate(F.sequence(F.lit(1), "draws"), F.lit(0), draw))
             .where("copies > 0"))
    copies = drawn.select("doc", "key", F.explode(F.sequence(F.lit(1), "copies")).alias("copy_no"))
    return (copies.withColumn("place", F.xxhash64(F.lit("place"), "key", "copy_no"))
            .repartition("place").sortWithinPartitions("place")
            .select(*others(docs, "copy_no"), "copy_no"))
