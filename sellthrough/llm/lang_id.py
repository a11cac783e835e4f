"""Tell the language of documents by hyperdimensional letter profiles.

Every letter has a random vector of plus and minus ones.  The vector of three letters in a row
is the product of their vectors, each rotated by its place; a text's profile is the sum over all
its letter triples, and a language's prototype the sum over its training texts.  A text gets the
language whose prototype has the largest cosine with its profile.

Products of different random letters are all but at right angles, so the length of a profile
follows from the counts of its triples, and its product with a prototype from those of its triples.
Profiles are therefore never built one by one.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from sellthrough.llm.common import others

DIMENSIONS = 1024
TRAINING_TEXTS = 20_000        # per language, about; all are used where there are fewer
UNDETERMINED = "und"
LETTER_BITS = 21               # enough for any character
CHUNK = 1 << 20                # characters counted at a time
VECTORS = 4096                 # triple vectors built at a time
KEPT_TRIPLES = 1 << 20         # triples that a worker remembers, with their weights or products
WAITING = 1 << 16              # triples of texts that are looked up or summed together


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every character its lower-case letter's number, or 0 for anything that is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        character = chr(code)
        if character.isalpha():
            lower = character.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


@lru_cache(maxsize=1 << 14)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def triple_vectors(codes: np.ndarray) -> np.ndarray:
    """The vectors of letter triples, one row each."""
    mask = (1 << LETTER_BITS) - 1
    letters, rows = np.unique(np.concatenate([codes >> LETTER_BITS * k & mask for k in (2, 1, 0)]), return_inverse=True)
    first, second, third = np.stack([_letter_vector(int(x)) for x in letters])[rows.reshape(3, -1)]
    return np.roll(first, 2, axis=1) * np.roll(second, 1, axis=1) * third


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The different triples of several lists, in order, and the sum of each one's numbers."""
    codes, rows = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
    return codes, np.bincount(rows, np.concatenate([n for _, n in parts]))


def count_triples(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """The different letter triples of a text and their counts; None for a text without letters."""
    found = []
    for start in range(0, len(text or ""), CHUNK):
        part = text[max(0, start - 2):start + CHUNK]
        letters = _letters()[np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)]
        if not letters.any():
            continue
        letters = np.concatenate([[0], letters, [0]]).astype(np.int64)
        letters = letters[np.r_[True, (letters[1:] > 0) | (letters[:-1] > 0)]]   # one gap between words
        codes = letters[:-2] << 2 * LETTER_BITS | letters[1:-1] << LETTER_BITS | letters[2:]
        found.append(np.unique(codes, return_counts=True))
    if len(found) < 2:
        return found[0] if found else None
    codes, counts = _summed(found)
    return codes, counts.astype(np.int64)


def _length(counts: np.ndarray) -> float:
    return float(np.sqrt(DIMENSIONS * np.square(counts, dtype=np.float64).sum()))


def _bundle(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weighted sum of triple vectors."""
    return sum(weights[k:k + VECTORS] @ triple_vectors(codes[k:k + VECTORS]) for k in range(0, len(codes), VECTORS))


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the profiles of each language's texts, every text with the same length."""
    parts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}      # triples and weights
    waiting = 0

    def bundled() -> pa.RecordBatch:
        sums = [_bundle(*_summed(of_lang)).tolist() for of_lang in parts.values()]
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.string()), pa.array(sums, pa.list_(pa.float64()))],
                                          names=["lang", "bundle"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if found := count_triples(text.as_py()):
                parts.setdefault(lang, []).append((found[0], found[1] / _length(found[1])))
                waiting += len(found[0])
            if waiting > WAITING:
                parts, waiting = {name: [_summed(of_lang)] for name, of_lang in parts.items()}, 0
                if sum(len(of_lang[0][0]) for of_lang in parts.values()) > KEPT_TRIPLES:
                    yield bundled()
                    parts = {}
    yield bundled()


def training_sample(labelled: DataFrame, text: str = "text", lang: str = "lang", most: int = TRAINING_TEXTS,
                    id: str = "doc_id") -> DataFrame | None:
    """About ``most`` labelled texts of each language, as lang and text; None without any.

    They are chosen by a hash of the id and of the text's start and length, so that copies of a text
    under different ids are in or out one by one.
    """
    rows = labelled.where(F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.col(id).alias("id"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}   # one row per language
    if not sizes:
        return None
    share = F.lit(1.0)
    for name, size in sizes.items():
        share = F.when(F.col("lang") == name, min(1.0, most / size)).otherwise(share)
    place = F.pmod(F.xxhash64("id", F.substring("text", 1, 200), F.length("text")), F.lit(1_000_003)) / F.lit(1_000_003.0)
    return rows.where(place < share).select("lang", "text")


def train_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang", most: int = TRAINING_TEXTS,
                     id: str = "doc_id") -> dict[str, np.ndarray]:
    """A prototype vector of length 1 for every language among the labelled texts.

    Uses about ``most`` texts of each language.  Rows without a language or without letters are
    left out.
    """
    sample = training_sample(labelled, text, lang, most, id)
    if sample is None:
        return {}
    bundles = sample.mapInArrow(_bundles, "lang string, bundle array<double>")
    sums = (bundles.select("lang", F.posexplode("bundle").alias("at", "value"))
            .groupBy("lang", "at").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value")))["value"].alias("bundle")))
    prototypes = {r["lang"]: np.array(r["bundle"]) for r in sums.collect()}
    return {name: v / np.linalg.norm(v) for name, v in sorted(prototypes.items()) if v.any()}


class _Products:
    """Products of triples' vectors with every prototype, remembered in order of the triples."""

    def __init__(self, prototypes: np.ndarray):
        self.prototypes = prototypes
        self.codes, self.values = np.zeros(0, np.int64), np.zeros((0, len(prototypes)))

    def learn(self, codes: np.ndarray) -> None:
        """Work out what is missing for these triples."""
        missing = np.setdiff1d(codes, self.codes)
        if len(self.codes) + len(missing) > KEPT_TRIPLES:
            self.__init__(self.prototypes)
            missing = np.unique(codes)
        if len(missing):
            new = [triple_vectors(missing[k:k + VECTORS]) @ self.prototypes.T for k in range(0, len(missing), VECTORS)]
            at = np.searchsorted(self.codes, missing)
            self.codes, self.values = np.insert(self.codes, at, missing), np.insert(self.values, at, np.concatenate(new), axis=0)

    def of(self, codes: np.ndarray) -> np.ndarray:
        return self.values[np.searchsorted(self.codes, codes)]


def _guess(prototypes: dict[str, np.ndarray]):
    names = [*prototypes]
    against = np.array([*prototypes.values()]).reshape(-1, DIMENSIONS)

    def scored(found: list[tuple[np.ndarray, np.ndarray] | None], products: _Products) -> Iterator[tuple[str, float]]:
        if any(found):
            products.learn(np.concatenate([f[0] for f in found if f]))
        for triples in found:
            if triples is None:
                yield UNDETERMINED, 0.0
            else:
                cosines = triples[1] @ products.of(triples[0]) / _length(triples[1])
                best = int(np.argmax(cosines))
                yield names[best], float(np.clip(cosines[best], 0.0, 1.0))

    @F.pandas_udf("lang_pred string, score double")
    def guess(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        products = _Products(against)
        for texts in series:
            rows, found, waiting = [], [], 0
            for text in texts:
                found.append(count_triples(text) if names else None)
                waiting += len(found[-1][0]) if found[-1] else 0
                if waiting > WAITING:
                    rows.extend(scored(found, products))
                    found, waiting = [], 0
            rows.extend(scored(found, products))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return guess


def held_out(id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a row is kept out of training: one in ``folds``, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % folds == 0, F.lit(False))


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add lang_pred and score (cosine with that language's prototype, 0 to 1) to every row.

    Null texts and texts without letters get ``und`` and 0, as does everything when there are no
    prototypes.  Equal cosines go to the first language by name.  Input columns with the names
    of results are replaced.
    """
    guessed = docs.select(F.struct("*").alias("doc")).withColumn("guess", _guess(prototypes)(F.col("doc")[text]))
    return guessed.select(*others(docs, "lang_pred", "score"), "guess.lang_pred", "guess.score")


def evaluate_identification(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Learn from four fifths of the labelled documents and tell the language of all.

    Returns the id, held_out (not used for training), lang_pred and score, one row per input row.
    Rows without an id are not held out.
    """
    prototypes = train_prototypes(docs.where(~held_out(id)), text, lang, id=id)
    rows = docs.select(F.col(id).alias("id"), held_out(id).alias("held_out"), F.col(text).alias("text"))
    return identify(rows, prototypes).select(F.col("id").alias(id), "held_out", "lang_pred", "score")
