"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Merging pairs by rank gives every prefix of a piece exactly one possible last token. An automaton over the vocabulary
reports the tokens that end at each position; the one that can follow the last token of the prefix
before it is stored. Two tokens can stand side by side if undoing their merges, latest first, never
meets a pair across the border that would have been merged earlier. Following the stored tokens back
from the end gives the ids.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from flowscope.llm.text import RunEncoder, text_slices, whole_texts

#: How byte-level tokenizers cut a text into pieces.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
NEVER = 1 << 60


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixEncoder:
    """Encodes and decodes with a byte-level vocabulary in a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary, merges = stored["model"]["vocab"], stored["model"]["merges"]
        letters = byte_characters()
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.cuts = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.bytes_of = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items() if t not in self.special}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.made = dict.fromkeys(self.bytes_of, -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.pairs: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            if whole in self.parts:
                raise ValueError(f"token {whole} has two merges; its last tokens would not be unique")
            self.pairs[pair], self.parts[whole], self.made[whole] = rank, pair, rank
        self.matches = ahocorasick.Automaton()
        for token, data in self.bytes_of.items():
            if data and (len(data) == 1 or token in self.parts):
                self.matches.add_word(data.decode("latin-1"), (len(data), token))
        self.matches.make_automaton()
        self.adjacent: dict[tuple[int, int], bool] = {}

    def can_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens side by side."""
        made, parts, limit = self.made, self.parts, NEVER
        while self.pairs.get((left, right), NEVER) >= limit:
            if made[left] > made[right]:
                limit, left = made[left], parts[left][1]
            elif made[right] >= 0:
                # Of equal pairs the left one merges first, so here an equal rank is too early as well.
                limit, right = made[right] + 1, parts[right][0]
            else:
                return True
        return False

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        last, adjacent = [-1] * len(piece), self.adjacent
        for end, (size, token) in self.matches.iter(piece.decode("latin-1")):
            if last[end] >= 0:
                continue
            if size <= end:
                pair = (last[end - size], token)
                fits = adjacent.get(pair)
                if fits is None:
                    if len(adjacent) > 1_000_000:
                        adjacent.clear()
                    fits = adjacent[pair] = pair[0] >= 0 and self.can_follow(*pair)
                if not fits:
                    continue
            last[end] = token
        found, end = [], len(piece) - 1
        while end >= 0:
            found.append(last[end])
            end -= len(self.bytes_of[last[end]])
        return found[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the strings of special tokens in it become their ids."""
        ids: list[int] = []
        for part in self.cuts.split(text) if self.special else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for piece in PIECES.findall(part):
                    ids += self.encode_piece(piece.encode())
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ids, special tokens included; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def prefix_encoder(path: str) -> tuple[PrefixEncoder, RunEncoder]:
    """The encoder for a vocabulary file, loaded once per Python worker."""
    own = PrefixEncoder(path)
    return own, RunEncoder(lambda strings: [array("I", own.encode(s)).tobytes() for s in strings], "".join(own.special))


def encode_and_decode(docs: DataFrame, tokenizer_path: str, schema: str, summarise) -> DataFrame:
    """Encode each whole text of ``docs`` (doc_id, text), decode the ids, and summarise both.

    ``summarise`` takes the ids as an array and the decoded text, and returns a tuple of the columns
    in ``schema``, which follow doc_id. A null text counts as empty; repeated rows and null ids are
    treated like any others. Other columns are ignored.
    """
    names = ["doc_id", *(part.split()[0] for part in schema.split(","))]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, runs = prefix_encoder(tokenizer_path)
        for batch in text_slices(batches):
            ids, bounds = runs.encode(whole_texts(batch))
            rows = []
            for i in range(batch.num_rows):
                part: np.ndarray = ids[bounds[i] : bounds[i + 1]]
                rows.append(summarise(part, own.decode(part.tolist())))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in zip(*rows, strict=True))], names)

    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id long, {schema}")
