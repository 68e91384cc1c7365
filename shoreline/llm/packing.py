"""Packing documents into training sequences, best fit first.

Documents longer than a sequence are cut into full pieces. Pieces go, largest
first, into the bin whose free space is the tightest that holds them. Bins
are kept by free space, with a bitmap of the spaces in use, so the next
fitting space is one bit operation away. Each bin carries a bitmap of the
duplicate clusters it holds and one of the sources that have used up their
allowance; the search goes on to roomier bins until one is compatible, and
opens a new bin when none is.

Pieces are dealt into shards of bounded size, each packed by one task: at the
scale of a shard the loss at its last open bins is negligible. Shards are
stretches of the training order where one is given, and random otherwise, so
a hot source, cluster or id spreads over all shards.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreline.llm.storage import materialise
from shoreline.llm.text import word_count

PIECES_PER_SHARD = 8192


def best_fit(sizes: list[int], clusters: list, sources: list, capacity: int, per_source: int) -> list[int]:
    """Bin number of each piece; sizes must not exceed ``capacity``.

    Pieces without words fit anywhere and take up no allowance.
    """
    repeated = {c: 1 << i for i, c in enumerate(c for c, n in Counter(clusters).items() if n > 1)}
    source_bit = {s: 1 << i for i, s in enumerate(dict.fromkeys(sources))}
    by_space: dict[int, list[int]] = defaultdict(list)
    spaces = 0  # bit r is set when some bin has r free words
    held: list[int] = []
    spent: list[int] = []
    counts: Counter = Counter()
    result = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[i]
        cluster, source = (repeated.get(clusters[i], 0), source_bit[sources[i]]) if size else (0, 0)
        rest, found = spaces >> size << size, None
        while rest and found is None:
            space = (rest & -rest).bit_length() - 1
            rest &= rest - 1
            found = next((b for b in by_space[space] if not (held[b] & cluster or spent[b] & source)), None)
        if found is None:
            found, space = len(held), capacity
            held.append(0)
            spent.append(0)
        else:
            by_space[space].remove(found)
            if not by_space[space]:
                spaces &= ~(1 << space)
        by_space[space - size].append(found)
        spaces |= 1 << (space - size)
        held[found] |= cluster
        counts[found, source] += 1
        if counts[found, source] >= per_source:
            spent[found] |= source
        result[i] = found
    return result


def pack_documents(docs: DataFrame, capacity: int = 2048, per_source: int = 8,
                   id_column: str = "doc_id", text_column: str = "text",
                   source_column: str = "source", order: Column | None = None) -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``bin_id``.

    ``start`` and ``length`` count words; the pieces of a document cover it
    exactly and no bin exceeds ``capacity``. No bin holds two documents with
    the same words, and none more than ``per_source`` pieces of one source.
    A null or empty document is one piece of length 0; null is a source.
    Repeated rows are packed each, into different bins. With an ``order`` over
    the documents, bins are numbered along it, give or take a shard.
    """
    words = F.lower(F.trim(F.regexp_replace(F.coalesce(text_column, F.lit("")), r"[\x20\x09-\x0D]+", " ")))
    sized = docs.select(F.col(id_column), F.col(source_column).alias("source"),
                        word_count(F.col(text_column)).alias("size"), F.xxhash64(words).alias("cluster"),
                        (F.xxhash64(F.monotonically_increasing_id()) if order is None else order).alias("order"))
    last = F.greatest(F.ceil(F.col("size") / capacity), F.lit(1)).cast("int") - 1
    pieces = (sized.withColumn("piece", F.explode(F.sequence(F.lit(0), last)))
              .withColumn("start", F.col("piece").cast("bigint") * capacity)
              .withColumn("length", F.least(F.lit(capacity), F.col("size") - F.col("start")).cast("bigint"))
              .withColumn("cluster", F.xxhash64("cluster", "piece")).drop("size"))
    pieces = materialise(pieces, "pieces")
    shards = max(1, math.ceil(pieces.count() / PIECES_PER_SHARD))
    schema = pieces.select(id_column, "piece", "start", "length", F.lit(0).cast("bigint").alias("bin_id")).schema

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if parts:
            shard = pd.concat(parts, ignore_index=True)
            bins = best_fit(shard["length"].tolist(), shard["cluster"].tolist(), shard["source"].tolist(), capacity, per_source)
            along = pd.factorize(np.array(bins))[0]  # numbered as they come up in the order
            shard["bin_id"] = shard["shard"].astype("int64") * 2 ** 32 + along
            yield shard[schema.names]

    return (pieces.repartitionByRange(shards, "order", "piece").sortWithinPartitions("order", "piece").drop("order")
            .withColumn("shard", F.spark_partition_id()).mapInPandas(pack, schema))
