"""Exact deduplication against immutable snapshots.

Each snapshot of texts already accepted keeps, beside its table of digests, a
static binary fuse filter per bucket: about nine bits per text, never
updated. A new batch is first grouped by itself, so its own duplicates never
reach the filters. Its distinct digests are then screened; those the filter
rules out are new for certain, and only the positives join the snapshot's
exact buckets, where the 256-bit digest and the length of the bytes decide.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.llm.storage import materialise

KEYS_PER_BUCKET = 50_000
MIX = 0xBF58476D1CE4E5B9


class FuseFilter:
    """A binary fuse filter over 64-bit keys with 8-bit fingerprints.

    A key maps to one slot in each of three neighbouring segments; the exclusive
    or of the slots is its fingerprint. No false negatives, about 0.4 % false
    positives.
    """

    def __init__(self, seed: int, segment: int, slots: np.ndarray):
        self.seed, self.segment, self.slots = seed, segment, slots

    @staticmethod
    def places(keys: np.ndarray, seed: int, segment: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Three slots and the fingerprint of each key."""
        h = keys.astype(np.uint64) ^ np.uint64(seed)
        for shift in (30, 27):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(MIX)
        h ^= h >> np.uint64(31)
        first = (h >> np.uint64(40)) % np.uint64(size // segment - 2)
        within = [(h >> np.uint64(s)) % np.uint64(segment) for s in (8, 20, 32)]
        slots = np.stack([(first + np.uint64(i)) * np.uint64(segment) + within[i] for i in range(3)])
        return slots.astype(np.int64), (h ^ (h >> np.uint64(32))).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(np.asarray(keys).astype(np.int64))
        segment = 1 << max(2, round(math.log(max(len(keys), 2)) / math.log(3.33) + 1.25))
        size = (max(3, math.ceil(1.3 * len(keys) / segment)) + 2) * segment
        for seed in range(1, 1000):
            slots, prints = cls.places(keys, seed * MIX % 2 ** 64, segment, size)
            order = cls.peel(slots, size)
            if order is not None:
                table, columns = [0] * size, slots.T.tolist()
                for key, free in reversed(order):
                    a, b, c = columns[key]
                    table[free] = int(prints[key]) ^ table[a] ^ table[b] ^ table[c] ^ table[free]
                return cls(seed * MIX % 2 ** 64, segment, np.array(table, dtype=np.uint8))
        raise ValueError("no seed gives a filter")

    @staticmethod
    def peel(slots: np.ndarray, size: int) -> list[tuple[int, int]] | None:
        """Keys in an order in which each has a slot no later key uses."""
        degree = np.bincount(slots.ravel(), minlength=size).tolist()
        held = np.zeros(size, dtype=np.int64)
        for row in slots:
            np.bitwise_xor.at(held, row, np.arange(slots.shape[1]))
        held, columns = held.tolist(), slots.T.tolist()
        alone, order = [s for s, n in enumerate(degree) if n == 1], []
        while alone:
            free = alone.pop()
            if degree[free] != 1:
                continue
            key = held[free]
            order.append((key, free))
            for slot in columns[key]:
                degree[slot] -= 1
                held[slot] ^= key
                if degree[slot] == 1:
                    alone.append(slot)
        return order if len(order) == slots.shape[1] else None

    def contains(self, keys: np.ndarray) -> np.ndarray:
        slots, prints = self.places(np.asarray(keys).astype(np.int64), self.seed, self.segment, len(self.slots))
        return np.bitwise_xor.reduce(self.slots[slots], axis=0) == prints


def text_digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(id, n_chars, n_bytes, text_sha256)``; digest and bytes of the text without white space."""
    text = F.coalesce(text_column, F.lit(""))
    bare = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    return (docs.select(F.col(id_column).alias("id"), F.length(text).cast("bigint").alias("n_chars"), bare.alias("bare"))
            .select("id", "n_chars", F.octet_length("bare").alias("n_bytes"), F.sha2("bare", 256).alias("text_sha256")))


def text_groups(digests: DataFrame) -> DataFrame:
    """One row per distinct text: its size in rows and the row that stays."""
    best = F.min(F.struct((-F.col("n_chars")).alias("order"), F.col("id").isNull().alias("no_id"), "id"))
    return digests.groupBy("text_sha256", "n_bytes").agg(F.count(F.lit(1)).alias("rows"), best.alias("best"))


def _key(digest: str):
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def snapshot_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """A filter per bucket of a snapshot's groups."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        f = FuseFilter.build(rows["key"].to_numpy())
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1], "seed": [str(f.seed)], "segment": [f.segment],
                             "slots": [f.slots.tobytes()]})
    keys = snapshot.select(_key("text_sha256").alias("key")).withColumn("bucket", F.pmod("key", F.lit(buckets)))
    return keys.groupBy("bucket").applyInPandas(build, "bucket bigint, seed string, segment int, slots binary")


def screen(batch: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """``batch`` (distinct texts) with ``seen``: whether the filters may hold the text."""
    keyed = batch.withColumn("key", _key("text_sha256")).withColumn("bucket", F.pmod("key", F.lit(buckets)))
    schema = batch.select("text_sha256", F.lit(True).alias("seen")).schema

    def probe(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        seen = np.zeros(len(rows), dtype=bool)
        for f in found.itertuples():
            seen |= FuseFilter(int(f.seed), f.segment, np.frombuffer(f.slots, np.uint8)).contains(rows["key"].to_numpy())
        return pd.DataFrame({"text_sha256": rows["text_sha256"], "seen": seen})

    return (keyed.select("text_sha256", "key", "bucket").groupBy("bucket")
            .cogroup(filters.groupBy("bucket")).applyInPandas(probe, schema))


def merge_batch(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Groups of a snapshot and of a new batch, merged where texts are equal."""
    buckets = max(1, math.ceil(max(snapshot.count(), batch.count()) / KEYS_PER_BUCKET))
    filters = materialise(snapshot_filters(snapshot, buckets), "filters")
    positives = screen(batch, filters, buckets).where("seen").select("text_sha256")
    hits = batch.join(positives, "text_sha256", "left_semi")
    # New texts and snapshot texts stay as they are; only hits meet their exact bucket.
    both = ["text_sha256", "n_bytes"]
    met = materialise(hits.select(*both, F.col("rows").alias("more"), F.col("best").alias("other"))
                      .join(snapshot, both), "met")
    merged = met.select(*both, (F.col("rows") + F.col("more")).alias("rows"), F.least("best", "other").alias("best"))
    return (merged.unionByName(snapshot.join(met, both, "left_anti"))
            .unionByName(batch.join(met, both, "left_anti")))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they agree without ASCII white space; null counts as
    empty. Of equal texts the row with the most characters stays, then the
    smallest id, null last. Rows that repeat an id are one document landed
    twice: all count in ``group_size`` and share the decision. Half of the
    documents, picked by id, form the snapshot, the rest the new batch.
    """
    digests = materialise(text_digests(docs, id_column, text_column), "digests")
    late = F.pmod(F.xxhash64("id"), F.lit(2)) == 1
    groups = merge_batch(materialise(text_groups(digests.where(~late)), "snapshot"),
                         materialise(text_groups(digests.where(late)), "batch"))
    return digests.join(groups, ["text_sha256", "n_bytes"]).select(
        F.col("id").alias(id_column), F.col("best.id").alias("keep_id"), F.col("rows").alias("group_size"),
        F.col("id").eqNullSafe(F.col("best.id")).alias("kept"), "text_sha256")
