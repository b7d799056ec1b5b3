"""Encode texts into byte-pair tokens and decode tokens into the same bytes.

The vocabulary is a table of byte strings and their ranks.  The tokenizer
library works on characters, so each of the 256 bytes stands as one character;
decoding reverses that table.  Of the ways to put a token together only one
can occur, the one that merging its own bytes by rank ends with, which gives
the library's merge list.

A token may hold part of a character.  Its offset is then the place of that
character, and only all tokens of the character together decode to it.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tillroll.llm.token_totals import PIECES
from tillroll.session import ship_package

# Texts have few distinct words, so their tokens are kept; a full store starts anew.
MOST_KEPT = 300_000
# Documents whose tokens are put together at once.
ROWS = 500
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_characters() -> list[str]:
    """A printable character for every byte: itself where it has one, else the next from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def merge_of(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """What is left of a token's bytes after all merges that rank before it; two parts if merging can form it."""
    parts = [bytes([b]) for b in token]
    while len(parts) > 2:
        rank, i = min((ranks.get(parts[i] + parts[i + 1], len(ranks)), i) for i in range(len(parts) - 1))
        if rank >= ranks[token]:
            break
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


class Store(dict):
    """Tokens of known strings, as 32-bit ids; when full, only those asked for again since then stay."""

    def __init__(self, encode):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.pop(key, None)
        if found is None:
            found = self.encode(key)
        if len(self) >= MOST_KEPT // 2:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


class ByteCoder:
    """Encodes and decodes whole texts under one vocabulary; ids are NumPy arrays of 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        shown = byte_characters()

        def characters(data: bytes) -> str:
            return "".join(shown[b] for b in data)

        merges = (merge_of(t, ranks) for t in sorted(ranks, key=ranks.get) if len(t) > 1)
        self.tokenizer = Tokenizer(models.BPE(
            vocab={characters(t): rank for t, rank in ranks.items()},
            merges=[tuple(map(characters, m)) for m in merges if len(m) == 2], ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._prepare()

    def _prepare(self) -> None:
        self.split = regex.compile(PIECES).findall
        self.blank_after_white = re.compile(f"[{WHITE}] ").search
        self.pieces = Store(lambda piece: np.array(self.tokenizer.encode(piece).ids, np.int32).tobytes())
        self.spaced = Store(lambda words: self._joined(" " + words))
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        by_id = {i: bytes(byte_of[c] for c in t) for t, i in self.tokenizer.get_vocab().items()}
        tokens = [by_id.get(i, b"") for i in range(max(by_id, default=0) + 1)]
        # All tokens in one row of bytes; an empty one at the end stands for unknown ids.
        self.sizes = np.array([*map(len, tokens), 0])
        self.places = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def __getstate__(self) -> str:
        return self.tokenizer.to_str()

    def __setstate__(self, state: str) -> None:
        self.tokenizer = Tokenizer.from_str(state)
        self._prepare()

    def _joined(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; none for null."""
        text = text or ""
        if text.endswith(" ") or self.blank_after_white(text):
            return np.frombuffer(self._joined(text), np.int32)
        # A single blank belongs to the word after it, so each can be looked up with its word.
        first, *rest = text.split(" ")
        return np.frombuffer(self._joined(first) + b"".join(map(self.spaced.__getitem__, rest)), np.int32)

    def offsets(self, text: str, ids: np.ndarray) -> np.ndarray:
        """The character of ``text`` in which each token begins."""
        character = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80) - 1
        sizes = self.sizes[ids]
        return character[np.cumsum(sizes) - sizes].astype(np.int32)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the ids stand for, and how many each; ids outside the vocabulary stand for none."""
        ids = np.where((ids >= 0) & (ids < len(self.sizes) - 1), ids, len(self.sizes) - 1)
        sizes = self.sizes[ids]
        shift = self.places[ids] - (np.cumsum(sizes) - sizes)
        return self.bytes[np.repeat(shift, sizes) + np.arange(sizes.sum())], sizes


def encode_texts(docs: DataFrame, coder: ByteCoder, offsets: bool = False) -> DataFrame:
    """Token ids of every document.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id`` and ``ids`` for
    each of its rows, and with ``offsets`` also ``starts``, the character at
    which each token begins.  Null and empty texts have no tokens.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(coder)
    columns = ["ids", "starts"] if offsets else ["ids"]

    def lists(rows: list[np.ndarray]) -> pa.ListArray:
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))

    def encode(batches):
        coder = shared.value
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                part = batch.slice(i, ROWS)
                texts = [t or "" for t in part["text"].to_pylist()]
                found = [[coder.encode(t) for t in texts]]
                if offsets:
                    found.append([coder.offsets(t, ids) for t, ids in zip(texts, found[0])])
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(lists, found)], ["doc_id", *columns])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, ", ".join(["doc_id long", *(f"{c} array<int>" for c in columns)]))


def decode_tokens(encoded: DataFrame, coder: ByteCoder) -> DataFrame:
    """Add ``data``, the bytes that the ``ids`` of every row decode to.

    Whole texts decode to their UTF-8 bytes.  A part of the ids can begin or
    end inside a character, which is why bytes are returned and no string.
    Null lists, null ids and ids outside the vocabulary stand for no bytes.
    """
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(coder)

    def decode(batches):
        coder = shared.value
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                part = batch.slice(i, ROWS)
                ids = part["ids"]
                data, sizes = coder.decode(ids.flatten().fill_null(-1).to_numpy(zero_copy_only=False))
                counts = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
                texts = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids, texts.cast(pa.binary())], ["doc_id", "ids", "data"])

    return encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(
        decode, "doc_id long, ids array<int>, data binary")
