"""Byte-pair encoding by longest matches with backtracking, and decoding by an offset table.

An Aho-Corasick automaton finds every token that occurs in a word.  The encoder takes the longest
token at each position whose pairing with the token before it is one that merging would leave
apart, and steps back where none fits.  Since a sequence of tokens is the result of merging if and
only if each adjacent pair is, this gives exactly the ids of applying the merges in order, and no
position is given up twice, so time grows with the length of the word.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from sellthrough.llm.pieces import PieceIds, around_specials, byte_letters, other_capitals, splitter

TOKENIZER_FILE = "word_bpe_49k.json"
NEVER = float("inf")
WORD_END = "\0"      # stands for the vocabulary's word-end mark, whose letters may occur in a text
ID_BYTES = np.dtype("<u4")


class BacktrackingBpe:
    """Encoder and decoder for a byte-level BPE tokenizer file with marked word ends."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = splitter(split)
        self.letters = byte_letters()
        self.has_other_capitals = re.compile(f"[{''.join(map(chr, other_capitals()))}\0]").search

        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        ids = [(self.vocab[a], self.vocab[b], self.vocab[a + b]) for a, b in pairs]
        self.rank = {(a, b): k for k, (a, b, _) in enumerate(ids)}
        self.halves = {whole: (a, b) for a, b, whole in ids}
        self.apart: dict[tuple[int, int], bool] = {}     # the pair-compatibility table
        whole = {i for i in self.vocab.values() if i not in self.halves}
        for a, b, merged in ids:                         # tokens that merging their own text gives
            if a in whole and b in whole and self._stay_apart(a, b, self.rank[a, b]):
                whole.add(merged)
        self.tokens = ahocorasick.Automaton()
        for token, i in self.vocab.items():
            if i in whole:
                text = token.removesuffix(end) + WORD_END if token.endswith(end) else token
                self.tokens.add_word(text, (len(text), i))
        self.tokens.make_automaton()

        names = {i: t for t, i in [*self.vocab.items(), *self.specials.items()]}
        texts = [f"{names.get(i, '')} ".encode() for i in range(max(names) + 1)]
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.cumsum([0, *map(len, texts)])
        self.ids_of = PieceIds(lambda word: np.array(self.encode_word(word), ID_BYTES).tobytes())

    def _edge(self, token: int, side: int, until: float) -> list[tuple[int, float]]:
        """The parts that touch a token's edge while it is merged, with the rank that ends each."""
        parts = [(token, until)]
        while token in self.halves:
            until = self.rank[self.halves[token]]
            token = self.halves[token][side]
            parts.append((token, until))
        return parts

    def _stay_apart(self, left: int, right: int, until: float = NEVER) -> bool:
        """Whether no merge before rank ``until`` joins parts of two adjacent tokens.

        Parts merge if their rank comes before that of the merges that take either of them
        away; of equal merges the one further left comes first.
        """
        for a, a_ends in self._edge(left, 1, until):
            for b, b_ends in self._edge(right, 0, until):
                rank = self.rank.get((a, b), NEVER)
                if rank < a_ends and (rank < b_ends or rank == b_ends < until):
                    return False
        return True

    def _fit(self, left: int, right: int) -> bool:
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) > 1 << 20:
                self.apart.clear()
            known = self.apart[left, right] = self._stay_apart(left, right)
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word as the split pattern finds it."""
        text = "".join(map(self.letters.__getitem__, word.encode("utf-8", "replace"))) + WORD_END
        at: list[list[tuple[int, int]]] = [[] for _ in text]
        for last, (length, token) in self.tokens.iter(text):
            at[last + 1 - length].append((length, token))    # found in order of length
        size, position, taken = len(text), 0, []
        while position < size:
            before = taken[-1][1] if taken else None
            while at[position]:
                length, token = at[position].pop()
                after = position + length
                if (after == size or at[after]) and (before is None or self._fit(before, token)):
                    taken.append((length, token))
                    position = after
                    break
            else:                                            # nothing fits here: step back
                if not taken:
                    raise ValueError(f"the vocabulary does not cover {word[:50]!r}")
                position -= taken.pop()[0]
        return [token for _, token in taken]

    def encode(self, text: str) -> bytes:
        """Ids of a text as packed little-endian unsigned 32-bit integers."""
        parts = []
        for part in around_specials(text, self.specials):
            if isinstance(part, int):
                parts.append(np.array([part], ID_BYTES).tobytes())
            else:
                # Lower case letter by letter: a capital sigma has no form for the end of a word.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                if self.has_other_capitals(plain):
                    plain = plain.translate(other_capitals())
                parts.extend(map(self.ids_of.__getitem__, self.words(plain)))
        return b"".join(parts)

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of packed ids: the tokens as written in the vocabulary, split by spaces."""
        tokens = np.frombuffer(ids, ID_BYTES)
        starts = self.offsets[tokens]
        lengths = self.offsets[tokens + 1] - starts
        shift = starts - (np.cumsum(lengths) - lengths)
        return self.bytes[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()[:-1]


@lru_cache(maxsize=2)
def _loaded(tokenizer_json: str) -> BacktrackingBpe:
    return BacktrackingBpe(tokenizer_json)


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    bpe = _loaded(tokenizer.value)
    step = 512
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            rows = []
            for text in part.column(1):
                ids = bpe.encode(text.as_py() or "")
                rows.append((len(ids) // ID_BYTES.itemsize, hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(bpe.decode(ids)).hexdigest(), ids if keep_ids else None))
            counts, sums, texts, ids = zip(*rows)
            columns = [part.column(0), pa.array(counts, pa.int64()), pa.array(sums), pa.array(texts)]
            names = [part.schema.names[0], "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_ids:
                columns, names = [*columns, pa.array(ids, pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names=names)


def encode_documents(docs: DataFrame, id: str = "doc_id", text: str = "text",
                     tokenizer: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Encode every text and decode it again.

    Returns the id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit integers)
    and decoded_sha256 (of the decoded text), one row per input row, and with ``keep_ids`` the
    packed ids.  Null and empty texts have no tokens.  ``tokenizer`` is the path of a tokenizer
    file on the driver, by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.select(F.col(id).alias("id")).schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * keep_ids
    encoded = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        partial(_encoded, tokenizer=shared, keep_ids=keep_ids), schema)
    return encoded.withColumnRenamed("id", id)
