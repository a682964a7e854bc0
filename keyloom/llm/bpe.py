"""Byte-pair encoding of whole texts with an existing vocabulary, and back.

A word is encoded without replaying its merges.  Two facts about byte-pair
encoding make that possible: the encoding of a prefix has exactly one last
token, and a row of tokens is an encoding exactly when every two neighbours
are compatible, which means that no merge would have joined them across their
border.  So, for every prefix of a word, an automaton names the tokens that
are suffixes of it, and the one that is compatible with the last token of
what remains is stored.  Following these tokens back from the end of the word
gives the ids.

The vocabulary is read from a ``tokenizers`` JSON file that every executor
can open.  Only files with word ends are handled: ``NFC`` and ``Lowercase``
normalising, one split pattern, and a suffix that marks the last byte of a
word.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words and pairs of tokens whose result a worker remembers.
REMEMBERED = 400_000
#: Rows that leave a worker together.
ROWS = 500
#: Added to the last byte of a word, which has symbols of its own.
WORD_END = 256


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the file: itself
    where it is printable, else the next free one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Remember(dict):
    """Results of ``compute`` by key; forgets all of them when it is full."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class Vocabulary:
    """A tokenizer file, with what encoding and decoding need of it."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        steps = {step["type"] for step in data["normalizer"]["normalizers"]}
        if not steps <= {"NFC", "Replace", "Lowercase"} or data["decoder"] or not data["model"]["end_of_word_suffix"]:
            raise ValueError(f"{path} is not a vocabulary with word ends")
        self.special = {token["content"]: token["id"] for token in data["added_tokens"]}
        self.split_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.words = regex.compile(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.pieces = {i: piece for piece, i in data["model"]["vocab"].items()} | {i: s for s, i in self.special.items()}
        self._read_merges(data["model"])
        self.compatible = Remember(lambda pair: self._joined_at(pair >> 32, pair & 0xFFFFFFFF) == self.never)
        self.word_ids = Remember(self._encode_word)
        self.chunk_ids = Remember(lambda chunk: tuple(chain.from_iterable(map(self.word_ids.__getitem__, self.words.findall(chunk)))))

    def _read_merges(self, model: dict) -> None:
        """The edges of each token and the automaton of all tokens that an
        encoding can hold.

        The right edge of a token lists the parts that lie at its right end
        while it is built, the smallest first, each with the rank of the merge
        that makes it grow; the left edge does so for its left end.
        """
        ids, suffix, byte = model["vocab"], model["end_of_word_suffix"], byte_characters()
        self.never = len(model["merges"])
        self.ranks = {ids[left] << 32 | ids[right]: rank for rank, (left, right) in enumerate(model["merges"])}
        symbols = set(ids) - {left + right for left, right in model["merges"]}
        self.right_edge = {ids[symbol]: [(ids[symbol], self.never)] for symbol in symbols}
        self.left_edge = dict(self.right_edge)
        pieces = list(symbols)
        for rank, (left, right) in enumerate(model["merges"]):
            token, left, right = ids[left + right], ids[left], ids[right]
            # A token that other merges would make differently is in no encoding.
            if left in self.left_edge and right in self.right_edge and self._joined_at(left, right) == rank:
                self.right_edge[token] = [*self.right_edge[right][:-1], (right, rank), (token, self.never)]
                self.left_edge[token] = [*self.left_edge[left][:-1], (left, rank), (token, self.never)]
                pieces.append(self.pieces[token])
        self.automaton = ahocorasick.Automaton()
        for piece in pieces:
            text = [byte[c] for c in piece.removesuffix(suffix)]
            if piece.endswith(suffix):
                text[-1] += WORD_END
            self.automaton.add_word("".join(map(chr, text)), (ids[piece], len(text)))
        self.automaton.make_automaton()

    def _joined_at(self, left: int, right: int) -> int:
        """Rank of the merge that joins two tokens across their border when
        their texts are encoded together; ``never`` if they stay apart.

        At any moment one part of each token touches the border.  These two
        are joined if their merge comes before either of them grows; of equal
        merges, the leftmost comes first.
        """
        lefts, rights = iter(self.right_edge[left]), iter(self.left_edge[right])
        (a, a_grows), (b, b_grows) = next(lefts), next(rights)
        while True:
            rank = self.ranks.get(a << 32 | b, self.never)
            if rank < a_grows and rank <= b_grows or a_grows == b_grows == self.never:
                return rank
            if a_grows <= b_grows:
                a, a_grows = next(lefts)
            else:
                b, b_grows = next(rights)

    def _encode_word(self, word: str) -> tuple[int, ...]:
        text = word.encode("utf-8", "surrogatepass").decode("latin-1")
        text = text[:-1] + chr(ord(text[-1]) + WORD_END)
        tokens, lengths = [0] * len(text), [0] * len(text)
        for end, (token, length) in self.automaton.iter(text):
            if not lengths[end]:
                before = end - length
                if before < 0 or self.compatible[tokens[before] << 32 | token]:
                    tokens[end], lengths[end] = token, length
        ids, end = [], len(text) - 1
        while end >= 0:
            ids.append(tokens[end])
            end -= lengths[end]
        return tuple(reversed(ids))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; a null text has none."""
        ids, start, text = [], 0, text or ""
        for found in self.split_special.finditer(text) if any(s in text for s in self.special) else ():
            ids += [*self._encode_plain(text[start : found.start()]), self.special[found.group()]]
            start = found.end()
        rest = self._encode_plain(text[start:] if start else text)
        return np.fromiter(chain(ids, rest) if ids else rest, dtype=np.int32)

    def _encode_plain(self, text: str) -> Iterator[int]:
        # Letters lose their case one by one, so a sigma never becomes a final one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # No word holds white space, so what lies between is looked up whole.
        return chain.from_iterable(map(self.chunk_ids.__getitem__, text.replace("\n", " ").split(" ")))

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.pieces.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary at ``path``, read once per worker."""
    return Vocabulary(path)


def _with_column(df: DataFrame, name: str, kind: T.DataType, arrow: pa.DataType, column: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """``df`` with ``name`` (replaced if it exists) filled in small slices."""
    rest = df.drop(name)
    schema = T.StructType([*rest.schema.fields, T.StructField(name, kind)])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                kept = [i for i, field in enumerate(part.schema.names) if field != name]
                columns = [part.column(i) for i in kept] + [pa.array(column(part), arrow)]
                yield pa.RecordBatch.from_arrays(columns, names=[part.schema.names[i] for i in kept] + [name])

    return df.mapInArrow(fill, schema)


def encode_texts(docs: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``, the tokens of every whole ``text``, by the vocabulary at ``path``.

    Ids equal those of the ``tokenizers`` library without special tokens
    added; the strings of special tokens in a text become those tokens.  Null
    and empty texts have no tokens.  Rows are kept as they are, repeated ones
    included; a column named ``ids`` is replaced.  An empty table stays empty.
    """

    def encode(part: pa.RecordBatch) -> list:
        encoder = vocabulary(path)
        return [encoder.encode(value) for value in part.column(text).to_pylist()]

    return _with_column(docs, ids, T.ArrayType(T.IntegerType()), pa.list_(pa.int32()), encode)


def decode_ids(encoded: DataFrame, path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add ``text``, the tokens of every row joined by spaces: the file names
    no decoder, so word ends and stand-ins for bytes stay as they are.  Null
    ``ids`` give null; a column named ``text`` is replaced."""

    def decode(part: pa.RecordBatch) -> list:
        decoder, column = vocabulary(path), part.column(ids)
        return [decoder.decode(value.values.to_numpy()) if value.is_valid else None for value in column]

    return _with_column(encoded, text, T.StringType(), pa.string(), decode)


def id_text(ids: str = "ids"):
    """Decimal ids joined by one space."""
    return F.array_join(F.col(ids).cast("array<string>"), " ")
