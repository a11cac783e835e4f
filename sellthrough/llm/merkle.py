"""Fingerprint documents by a hash tree over their sections, paragraphs and runs of words.

Sections are separated by blank lines, paragraphs by line breaks.  The leaves below a paragraph are
hashes of every five words in a row; where words are not set apart by spaces, characters take their
place.  A paragraph's digest covers its text and its leaves, a section's the digests of its paragraphs,
and the root those of the sections.  So equal roots mean equal texts, the digests that differ tell where
two texts differ, and the leaves that two trees share tell how alike they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sellthrough.llm.common import in_order

RUN_WORDS = 5          # the first runs of a paragraph are shorter, so that short ones have some too
# A word between spaces, or a single character of scripts without spaces and of very long words.
WORD = (r"(?<!\S)[\S&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]{1,24}+(?!\S)"
        r"|\S")


def _leaves(paragraph: Column) -> Column:
    # The outer list of one makes the words a variable, so that they are found once and not per run.
    return F.transform(F.array(F.regexp_extract_all(paragraph, F.lit(WORD), F.lit(0))), lambda words: F.transform(
        words, lambda word, k: F.xxhash64(word, *[F.get(words, k - back) for back in range(1, RUN_WORDS)])))[0]


def _tree(sections: Column) -> Column:
    """The digests above the leaves, from each paragraph's text digest and leaves."""
    digests = F.transform(sections, lambda section: F.transform(
        section, lambda p: F.md5(F.concat_ws(",", p["text"], F.hex(F.xxhash64(p["leaves"]))))))
    leaves = F.array_distinct(F.flatten(F.transform(sections, lambda s: F.flatten(s["leaves"]))))
    return F.transform(F.array(digests), lambda paragraphs: F.struct(
        F.sha2(F.concat_ws(",", F.transform(paragraphs, lambda d: F.md5(F.concat_ws(",", d)))), 256).alias("root"),
        paragraphs.alias("paragraphs"), leaves.alias("leaves")))[0]


def hash_tree(text: Column) -> Column:
    """Struct of root (64 hex digits), paragraphs (digests by section) and the different leaves."""
    sections = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), lambda section: F.transform(
        F.split(section, "\n"), lambda p: F.struct(F.md5(p).alias("text"), _leaves(p).alias("leaves"))))
    return F.transform(F.array(sections), _tree)[0]


def likeness(left: Column, right: Column) -> Column:
    """1 for equal roots, else the Dice coefficient of the two trees' leaves (0 to 1)."""
    common = F.size(F.array_intersect(left["leaves"], right["leaves"]))
    both = F.size(left["leaves"]) + F.size(right["leaves"])
    return F.when(left["root"] == right["root"], 1.0).otherwise(2.0 * common / F.greatest(both, F.lit(1)))


def changed_paragraphs(left: Column, right: Column) -> Column:
    """Numbers (from 0) of the paragraphs of ``left`` that differ from those of ``right``.

    Paragraphs are compared from the start and, where the two texts have different numbers of them,
    from the end as well: the edit then lies in all that remains between.
    """
    here, there = F.flatten(left["paragraphs"]), F.flatten(right["paragraphs"])

    def kept(a: Column, b: Column) -> Column:
        """How many paragraphs are equal before the first that differs."""
        differs = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)
        return F.when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")

    first = kept(here, there)
    last = F.size(here) - F.least(kept(F.reverse(here), F.reverse(there)), F.size(here) - first)
    between = F.when(last > first, F.sequence(first, last - 1)).otherwise(F.array().cast("array<int>"))
    one_by_one = F.array_compact(F.transform(F.zip_with(here, there, lambda x, y: x != y), lambda d, k: F.when(d, k)))
    return F.when(F.size(here) == F.size(there), one_by_one).otherwise(between)


def _predecessors(texts: DataFrame) -> DataFrame:
    """Per different (id, hash): the one before it in ascending order; the first has the last."""
    placed = in_order(texts.select("id", "hash").distinct(), "id", "hash")
    entry = F.struct("id", "hash")
    ends = placed.groupBy("part").agg(F.max_by(entry, "row").alias("end"))
    last = ends.agg(F.max_by("end", "part").alias("end"))
    # One row per partition: the end of the partition before it, or of the last for the first.
    ends = (ends.withColumn("end", F.lag("end").over(Window.orderBy("part")))
            .withColumn("end", F.coalesce("end", last.scalar())))
    inside = F.lag(entry).over(Window.partitionBy("part").orderBy("row"))
    return (placed.withColumn("before", inside).join(F.broadcast(ends), "part")
            .select("id", "hash", F.coalesce("before", "end").alias("before")))


def _key(id: str, hash: str) -> Column:
    """Names a text; of one type wherever it is built, so that equal keys need no cast."""
    return F.struct(F.col(id).alias("id"), F.coalesce(hash, F.lit(0)).alias("hash"))


def fingerprint_edits(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and a copy whose second half is taken from the next document.

    The next document is the one with the next greater id; the last is followed by the first.
    The edited copy keeps the first half (rounded up) of the text's characters and goes on with
    as many as were cut from the start of the next document, or all it has.

    Returns the id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next and changed_paragraphs, one row per input row.  Null texts are empty, a null id
    comes first, rows that share an id are ordered by a hash of their texts, and exact repeats
    of a row have the same next document.  A single document is its own next.
    """
    texts = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    before = _predecessors(texts)
    # Structs with a null id are equal to each other, so one key serves joins and the aggregation
    # between them, and both joins read one shuffle of the texts.
    texts = texts.select("text", _key("id", "hash").alias("key"))
    before = before.select(_key("id", "hash").alias("at"), "before")
    following = (
        texts.join(before, F.col("key") == F.col("at")).dropDuplicates(["key"])
        .select(_key("before.id", "before.hash").alias("to"), F.col("text").alias("next")))
    paired = texts.join(following, F.col("key") == F.col("to"))
    edited = F.concat(F.expr("substring(text, 1, cast(length(text) - length(text) div 2 as int))"),
                      F.expr("substring(next, 1, cast(length(text) div 2 as int))"))
    trees = (paired.select("key.id", "text", edited.alias("edited"), "next")
             .select("id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                     hash_tree(F.col("text")).alias("own"), hash_tree(F.col("edited")).alias("changed"),
                     hash_tree(F.col("next")).alias("next")))
    own, changed = F.col("own"), F.col("changed")
    return trees.select(
        F.col("id").alias(id), "n_chars", "edited_sha256", own["root"].alias("fingerprint"),
        changed["root"].alias("edited_fingerprint"), likeness(own, changed).alias("near_edited"),
        likeness(own, F.col("next")).alias("near_next"),
        changed_paragraphs(own, changed).alias("changed_paragraphs"))
