"""Near-duplicate vectors by cosine, with cover trees.

The top level of the tree cuts the vectors into cells around pivots; two
cells meet only if their covering radii leave room for a link. Each meeting
is one task, which builds nested levels of balls with halving radii on both
sides and walks them together: a pair of balls too far apart is skipped, a
pair so close that every member links is counted without comparing members,
and what remains is compared exactly, in double precision. Where vectors have
no structure to prune, all comparisons remain, spread over the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.llm.components import connected_components
from shoreline.llm.storage import materialise

ROWS_PER_PART = 8192
MAX_PIVOTS = 256  # bound of the pivots gathered on the Spark driver
LEAF = 64
CENTRES = 32
SLACK = 1e-6  # guards the bounds against rounding, in radians


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def angles(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ centre, -1, 1))


class Ball:
    """Vectors within ``radius`` of ``centre``, and smaller balls that cover them."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, centre: np.ndarray, limit: float):
        self.rows, self.centre, self.parts = rows, centre, []
        self.radius = float(angles(vectors[rows], centre).max()) + SLACK
        if len(rows) <= LEAF or self.radius < 0.01:
            return
        rest, limit = rows, min(limit, self.radius) / 2
        for _ in range(CENTRES):
            middle = vectors[rest[0]]
            near = angles(vectors[rest], middle) <= limit
            self.parts.append((rest[near], middle))
            rest = rest[~near]
            if not len(rest):
                break
        # Balls of a few vectors save nothing; those vectors stay together, uncovered.
        dense = [(r, c) for r, c in self.parts if len(r) >= LEAF]
        if not dense:
            self.parts = []
            return
        loose = np.concatenate([rest, *[r for r, _ in self.parts if len(r) < LEAF]])
        self.parts = [Ball(vectors, r, c, limit) for r, c in dense]
        if len(loose):
            flat = Ball.__new__(Ball)
            flat.rows, flat.centre, flat.parts = loose, centre, []
            flat.radius = float(angles(vectors[loose], centre).max()) + SLACK
            self.parts.append(flat)


def small_components(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest position reachable from each of ``n`` positions over links ``a``-``b``."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            return label


def dual_walk(left: np.ndarray, right: np.ndarray | None, weights: np.ndarray, cosine: float):
    """Links between two sets of unit vectors, or inside one if ``right`` is None.

    Returns, for the positions of both sets laid end to end, the weight linked
    with each and the smallest position in its component.
    """
    vectors = left if right is None else np.concatenate([left, right])
    count, label = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    tops = [np.arange(len(left))] + ([] if right is None else [np.arange(len(left), len(vectors))])
    trees = [Ball(vectors, rows, unit(vectors[rows].mean(axis=0, keepdims=True) + 1e-12)[0], math.pi) for rows in tops]
    reach, stack, links = math.acos(cosine), [(trees[0], trees[-1])], []
    while stack:
        a, b = stack.pop()
        apart = 0.0 if a is b else math.acos(min(1.0, max(-1.0, float(a.centre @ b.centre))))
        if apart - a.radius - b.radius > reach + SLACK:
            continue
        if apart + a.radius + b.radius < reach - SLACK:
            count[a.rows] += weights[b.rows].sum()
            if a is not b:
                count[b.rows] += weights[a.rows].sum()
            every = np.concatenate([a.rows, b.rows])
            links.append((every, np.full(len(every), every.min())))
        elif a is b and a.parts:
            stack.extend((x, y) for i, x in enumerate(a.parts) for y in a.parts[i:])
        elif a.parts and (not b.parts or a.radius >= b.radius):
            stack.extend((x, b) for x in a.parts)
        elif b.parts:
            stack.extend((a, y) for y in b.parts)
        else:
            for start in range(0, len(a.rows), 512):
                rows = a.rows[start:start + 512]
                near = vectors[rows] @ vectors[b.rows].T >= cosine
                if not near.any():
                    continue
                count[rows] += near @ weights[b.rows]
                if a is not b:
                    count[b.rows] += weights[rows] @ near
                i, j = np.nonzero(near)
                links.append((rows[i], b.rows[j]))
    if links:
        label = small_components(*(np.concatenate(x) for x in zip(*links)), len(vectors))
    return count, label


def vector_near_duplicates(vectors: DataFrame, cosine: float = 0.9, id_column: str = "vec_id",
                           vector_column: str = "embedding") -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other rows at ``cosine`` or above, ``component_id``
    is the smallest id reachable over such links, and the row with that id is
    kept. A vector that is null, empty or zero, or holds null or non-finite
    components, links with nothing, and so does a row without an id; vectors
    of different lengths never link. Equal vectors are compared once.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fair = F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False)) & F.col("id").isNotNull()
    known = materialise(rows.where(fair).groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"))
                        .withColumn("size", F.size("v")), "vectors")
    id_type = rows.schema["id"].dataType.simpleString()
    sizes = [r["size"] for r in known.select("size").distinct().limit(MAX_PIVOTS + 1).collect()]
    found = []
    for size in sizes:
        same = known.where(F.col("size") == size)
        found.append(_links_of_one_length(same, cosine, id_type))
    everything = rows.select("id", F.when(fair, F.col("v")).alias("v"))
    if not found:
        return everything.select(F.col("id").alias(id_column), F.lit(0).cast("bigint").alias("n_links"),
                                 F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    links = materialise(links, "vector-links")
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    owners = everything.join(known.select("v", F.col("id").alias("first")), "v", "left")
    copies = owners.where("id != first").select("id", F.col("first").alias("other"))
    parts = connected_components(links.select("id", "other").union(copies), "id", "other")
    n_links = F.greatest(F.coalesce("n", F.lit(1)) - 1, F.lit(0))
    component = F.coalesce("component", "id")
    return (owners.join(counts.withColumnRenamed("id", "first"), "first", "left")
            .join(parts.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_column), n_links.alias("n_links"), component.alias("component_id"),
                    component.eqNullSafe(F.col("id")).alias("kept")))


def _links_of_one_length(known: DataFrame, cosine: float, id_type: str) -> DataFrame:
    """``(id, n, other)``: weight linked with each vector, and a neighbour in its component."""
    total = known.count()
    wanted = min(MAX_PIVOTS, max(1, total // ROWS_PER_PART))
    sample = known.orderBy(F.xxhash64("id"), "id").limit(wanted).collect()
    pivots = unit(np.array([r["v"] for r in sample]))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = unit(np.stack(batch["v"].to_numpy()).astype(float))
            near = x @ pivots.T
            cell = near.argmax(axis=1)
            yield pd.DataFrame({"id": batch["id"], "weight": batch["weight"], "v": [r.tobytes() for r in x], "cell": cell,
                                "angle": np.arccos(np.clip(near[np.arange(len(x)), cell], -1, 1))})

    placed = materialise(known.select("id", "weight", "v").mapInPandas(
        place, f"id {id_type}, weight bigint, v binary, cell int, angle double"), "cells")
    # At most one row per pivot.
    cells = {r["cell"]: r for r in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("angle").alias("radius")).collect()}
    parts, first = {}, 0
    for cell, r in sorted(cells.items()):
        parts[cell] = range(first, first := first + math.ceil(r["n"] / ROWS_PER_PART))
    reach = math.acos(cosine) + 4 * SLACK
    apart = np.arccos(np.clip(pivots @ pivots.T, -1, 1))
    meets = {c: [p for d in cells if c == d or apart[c, d] - cells[c]["radius"] - cells[d]["radius"] <= reach for p in parts[d]] for c in cells}
    guide = known.sparkSession.createDataFrame([(c, parts[c][0], len(parts[c]), meets[c]) for c in cells], "cell int, start int, parts int, meets array<int>")
    own = F.col("start") + F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    met = (placed.join(guide, "cell").withColumn("part", own).withColumn("other", F.explode("meets"))
           .select("id", "weight", "v", "part", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["part", "id"])
        x = np.frombuffer(b"".join(rows["v"]), float).reshape(len(rows), -1)
        a, b = rows["a"].iloc[0], rows["b"].iloc[0]
        cut = int((rows["part"] == a).sum())
        if a != b and cut in (0, len(rows)):
            return pd.DataFrame({"id": [], "n": [], "other": []})
        count, label = dual_walk(x[:cut], None if a == b else x[cut:], rows["weight"].to_numpy(), cosine)
        linked, ids = np.flatnonzero(count), rows["id"].to_numpy()
        return pd.DataFrame({"id": ids[linked], "n": count[linked], "other": ids[label[linked]]})

    return met.groupBy("a", "b").applyInPandas(compare, f"id {id_type}, n bigint, other {id_type}")
