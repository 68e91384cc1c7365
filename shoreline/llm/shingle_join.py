"""Near-duplicate documents by the Jaccard similarity of word shingles.

Candidate pairs share a band of minimum hashes; with 43 bands of 6, a pair at
the threshold of 0.85 is missed once in about a thousand million times (at
0.8: once in five hundred thousand). Inside each block of candidates a
signature tree finds the true links: leaves are shingle sets, nodes hold the
union of their leaves' bitmaps and the range of their sizes, and two trees
are walked together, skipping every pair of nodes whose bitmaps leave too
little possible overlap. The links are decided on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.llm.blocks import Groups, candidate_blocks, verified_links
from shoreline.llm.components import connected_components
from shoreline.llm.storage import materialise

BANDS, ROWS = 43, 6
BITS = 4096
FANOUT = 8
_random = np.random.default_rng(7)
FLIPS = _random.integers(0, 2 ** 32, BANDS * ROWS, dtype=np.uint32)[:, None]
FACTORS = _random.integers(0, 2 ** 32, BANDS * ROWS, dtype=np.uint32)[:, None] | np.uint32(1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    Words are runs without ASCII white space, A-Z lower-cased. A text with
    fewer words is one shingle; one without words has none.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    runs = zip(*[parts[i:] for i in range(words)]) if len(parts) >= words else [parts]
    return np.unique(np.fromiter((xxhash.xxh3_64_intdigest(b" ".join(run)) for run in runs), np.uint64))


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One key per band of minimum hashes."""
    short = (hashes >> np.uint64(32)).astype(np.uint32) ^ hashes.astype(np.uint32)
    least = np.full(BANDS * ROWS, 2 ** 32 - 1, np.uint32)
    for start in range(0, len(short), 4096):
        least = np.minimum(least, ((short[start:start + 4096] ^ FLIPS) * FACTORS).min(axis=1))
    bands = least.reshape(BANDS, ROWS)
    return np.array([xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) for i, band in enumerate(bands)], np.uint64).view(np.int64)


class Node:
    """A node of a signature tree: its bitmap, sizes and children or leaf."""

    __slots__ = ("bits", "low", "high", "excess", "children", "leaf")

    def __init__(self, bits, low, high, excess, children=(), leaf=None):
        self.bits, self.low, self.high, self.excess = bits, low, high, excess
        self.children, self.leaf = children, leaf


def signature_tree(sets: list[np.ndarray]) -> Node:
    """Leaves in order of size and smallest hash, joined level by level."""
    nodes = []
    for i in sorted(range(len(sets)), key=lambda i: (len(sets[i]), int(sets[i][0]))):
        marks = np.zeros(BITS, np.uint8)
        marks[(sets[i] % np.uint64(BITS)).astype(np.int64)] = 1
        bits = int.from_bytes(np.packbits(marks).tobytes())
        nodes.append(Node(bits, len(sets[i]), len(sets[i]), len(sets[i]) - bits.bit_count(), leaf=i))
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), FANOUT):
            group = nodes[start:start + FANOUT]
            bits = 0
            for node in group:
                bits |= node.bits
            above.append(Node(bits, min(n.low for n in group), max(n.high for n in group),
                              max(n.excess for n in group), group))
        nodes = above
    return nodes[0]


def tree_links(sets: list[np.ndarray], groups: Groups, percent: int) -> list[tuple[int, int]]:
    """Links between sets with ``100 * overlap >= percent * union``, up to components.

    Two leaves share at most as many shingles as their bitmaps share bits,
    plus the shingles that found their bit taken.
    """
    root, found = signature_tree(sets), []
    stack = [(root, root)]
    while stack:
        a, b = stack.pop()
        if a.leaf is not None and b.leaf is not None and (a is b or groups.find(a.leaf) == groups.find(b.leaf)):
            continue
        if 100 * min(a.high, b.high) < percent * max(a.low, b.low):
            continue
        most = min(a.high, b.high, (a.bits & b.bits).bit_count() + min(a.excess, b.excess))
        if (100 + percent) * most < percent * (a.low + b.low):
            continue
        if a.leaf is not None and b.leaf is not None:
            x, y = sets[a.leaf], sets[b.leaf]
            overlap = len(np.intersect1d(x, y, assume_unique=True))
            if 100 * overlap >= percent * (len(x) + len(y) - overlap):
                groups.join(a.leaf, b.leaf)
                found.append((a.leaf, b.leaf))
        elif a is b:
            stack.extend((x, y) for i, x in enumerate(a.children) for y in a.children[i:])
        elif b.leaf is not None or (a.leaf is None and a.high >= b.high):
            stack.extend((x, b) for x in a.children)
        else:
            stack.extend((a, y) for y in b.children)
    return found


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id``.

    Documents link when ``100 * intersection >= percent * union`` of their
    shingle sets; ``component_id`` is the smallest id reachable by links,
    itself included. A null, empty or blank text has no shingles and no
    links. Documents with equal sets are compared once. A null id has a null
    component; rows that repeat an id each get that id's result.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text, words)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), band_keys(found) if len(found) else None))
            yield pd.DataFrame(rows, columns=["n", "digest", "bands"]).assign(id=batch["id"].astype(object))

    measured = materialise(source.mapInPandas(measure, f"n bigint, digest binary, bands array<bigint>, id {id_type}"), "shingles")
    usable = measured.where("n > 0 and id is not null")
    equal = usable.groupBy("digest").agg(F.min("id").alias("first"))
    first = materialise(usable.join(equal, "digest").select("id", "first", F.when(F.col("id") == F.col("first"), F.col("bands")).alias("bands")), "distinct")
    keys = first.where("bands is not null").select("id", F.explode("bands").alias("key"))
    blocks = candidate_blocks(keys)

    def verify(texts: list, groups: Groups) -> list[tuple[int, int]]:
        return tree_links([shingles(t, words) for t in texts], groups, percent)

    links = verified_links(source.withColumnRenamed("text", "value"), blocks, verify)
    copies = first.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    found = connected_components(links.union(copies), "a", "b")
    return (measured.join(found.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))
