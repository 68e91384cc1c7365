"""Packing tokenised documents into training sequences as they arrive.

A level array counts the partly filled sequences at each fill level. The rest
of each document, after its full sequences are cut off, goes to the level that
leaves the smallest sum of squared counts: that keeps the levels evenly used,
so a sequence with the right gap is at hand for whatever comes next.

Every task packs the documents it reads, in one pass and without a shuffle. At
its end, or when ``MOST_OPEN`` sequences are open, the emptiest ones are cut up
to fill the gaps of the fullest. What remains is less than one sequence and is
cut at powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import functools
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_OPEN = 4096
# How byte-level BPE splits a text before merging, and its end-of-text token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@functools.cache
def load_vocabulary(path: str) -> tiktoken.Encoding:
    """Byte-level BPE from a file of base64 tokens and their ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def tokenise(text: str, vocabulary: tiktoken.Encoding) -> np.ndarray:
    """Token ids of a text, and the separator 0."""
    ids = vocabulary.encode(text, allowed_special="all") if END_OF_TEXT in text else vocabulary.encode_ordinary(text)
    return np.array([*ids, 0], "<u4")


@dataclass
class Piece:
    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc, self.start, self.ids[:n], self.doc_tokens),
                Piece(self.doc, self.start + n, self.ids[n:], self.doc_tokens))


def room_filled(pieces: list[Piece], room: int) -> tuple[list[Piece], list[Piece]]:
    """The first ``room`` tokens of ``pieces``, and the rest."""
    taken, rest = [], list(pieces)
    while rest and room:
        piece = rest.pop(0)
        if len(piece.ids) > room:
            piece, left = piece.cut(room)
            rest.insert(0, left)
        taken.append(piece)
        room -= len(piece.ids)
    return taken, rest


class Packer:
    """Sequences of ``length`` tokens, handed to ``ready`` when they are full."""

    def __init__(self, length: int):
        self.length = length
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)
        self.n_open = 0
        self.ready: list[list[Piece]] = []
        # Change of the sum of squares when a level loses or gains a sequence.
        self.loss = np.full(length, np.inf)
        self.loss[0] = 0  # a new sequence leaves no level
        self.gain = np.ones(length + 1)
        self.gain[length] = 0  # full sequences aren't counted

    def _count(self, level: int) -> None:
        n = len(self.open[level])
        self.loss[level] = 1 - 2 * n if n else np.inf
        self.gain[level] = 1 + 2 * n

    def put(self, sequence: list[Piece], fill: int) -> None:
        if fill == self.length:
            self.ready.append(sequence)
        elif fill:
            self.open[fill].append(sequence)
            self.n_open += 1
            self._count(fill)

    def add(self, doc: object, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.length
        for start in range(0, whole, self.length):
            self.ready.append([Piece(doc, start, ids[start:start + self.length], len(ids))])
        size = len(ids) - whole
        if not size:
            return
        change = self.loss[:self.length - size + 1] + self.gain[size:]
        level = len(change) - 1 - int(change[::-1].argmin())  # the fullest of equally good ones
        sequence = []
        if level:
            sequence = self.open[level].pop()
            self.n_open -= 1
            self._count(level)
        self.put([*sequence, Piece(doc, whole, ids[whole:], len(ids))], level + size)
        if self.n_open >= MOST_OPEN:
            self.put(*self.merge())

    def merge(self) -> tuple[list[Piece], int]:
        """Fill the fullest open sequences from the emptiest; the last, partly filled one is returned."""
        levels = sorted(level for level in self.open if self.open[level])
        sequences = [(s, level) for level in levels for s in self.open[level]]
        self.open.clear()
        self.n_open = 0
        self.loss[1:] = np.inf
        self.gain[:-1] = 1
        spare: list[Piece] = []
        first, last = 0, len(sequences)
        while first < last or spare:
            sequence, fill = sequences[last - 1] if first < last else ([], 0)
            last -= first < last
            while fill < self.length and (spare or first < last):
                if not spare:
                    spare = sequences[first][0]
                    first += 1
                taken, spare = room_filled(spare, self.length - fill)
                sequence = [*sequence, *taken]
                fill += sum(len(p.ids) for p in taken)
            if fill < self.length:
                return sequence, fill
            self.ready.append(sequence)
        return [], 0

    def close(self) -> None:
        rest, fill = self.merge()
        while rest:
            size = 1 << fill.bit_length() - 1
            sequence, rest = room_filled(rest, size)
            self.ready.append(sequence)
            fill -= size


def pack_sequences(docs: DataFrame, vocabulary: str, length: int = 1024,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    Columns: id, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``doc_tokens``
    (the closing separator included), ``sequence_id`` and ``offset``. A
    sequence has ``length`` tokens or a power of two. A null or empty document
    is its separator alone; ids may be null or repeat, each row is packed by
    itself. ``vocabulary`` is a tiktoken rank file that every executor can
    read. Sequence ids hold the number of the task, so they are the same
    again when a lost task is repeated.
    """
    schema = docs.select(F.col(id_column), *[F.lit(0).cast("bigint").alias(c) for c in (
        "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]).schema

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, next_id, words = Packer(length), None, load_vocabulary(vocabulary)

        def finished() -> pd.DataFrame:
            nonlocal next_id
            rows = []
            for sequence in packer.ready:
                offset = 0
                for p in sequence:
                    rows.append((p.doc, p.start, len(p.ids), zlib.crc32(p.ids), p.doc_tokens, next_id, offset))
                    offset += len(p.ids)
                next_id += 1
            packer.ready = []
            columns = zip(*rows) if rows else [[] for _ in schema.names]
            return pd.DataFrame({name: pd.Series(c, dtype=object if i == 0 else "int64") for i, (name, c) in enumerate(zip(schema.names, columns))})

        for batch in batches:
            next_id = int(batch["task"].iloc[0]) << 33 if next_id is None and len(batch) else next_id
            for doc, text in zip(batch["doc"].astype(object), batch["text"]):
                packer.add(None if pd.isna(doc) else doc, tokenise(text, words))
            yield finished()
        packer.close()
        yield finished()

    rows = docs.select(F.col(id_column).alias("doc"), F.coalesce(text_column, F.lit("")).alias("text"), F.spark_partition_id().alias("task"))
    return rows.mapInPandas(pack, schema)
