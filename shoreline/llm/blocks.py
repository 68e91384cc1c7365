"""Verifying similar items inside candidate blocks of any size.

Items that share a key are candidates. Groups joined by shared keys form
blocks, so each item is shipped once, and a verifier looks for links inside a
block. Large blocks are dealt to many tasks in two passes: first each part of
the block is verified together with the block's first item, the hub, which
links most of a large group of near copies at once; then the items not linked
with the hub, the guests, are dealt into parts of their own, and each part of
guests meets every other part of the block, one pair of parts at a time. All
pairs that can matter are covered: two items linked with the hub are in one
component already. Groups found in the first pass are known in the second.
No task needs to hold more than two parts.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.llm.components import connected_components
from shoreline.llm.storage import materialise

PART_ROWS = 1000
MOST_SENT = 2_000_000  # ids sent to every task, as 8-byte hashes


class Groups:
    """Union-find over the positions of a block."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        self.parent[self.find(i)] = self.find(j)


def candidate_blocks(keys: DataFrame) -> DataFrame:
    """``(id, block)`` for each item of ``keys(id, key)`` that shares a key with another item.

    ``block`` is the smallest id reachable over shared keys.
    """
    shared = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("other")).where("hub < other")
    star = keys.join(shared.drop("other"), "key").select("id", "hub")
    found = connected_components(star, "id", "hub")
    hubs = found.select(F.col("component").alias("id")).distinct()
    return materialise(found.select(F.col("node").alias("id"), F.col("component").alias("block"))
                       .union(hubs.select("id", F.col("id").alias("block"))), "blocks")


def block_members(items: DataFrame, blocks: DataFrame) -> DataFrame:
    """Rows of ``items`` whose id lies in a block, give or take a hash collision.

    While the list of ids is short it goes to every task, so the items outside
    of all blocks, usually most of the corpus, are dropped before any shuffle.
    A longer list is joined like any table.
    """
    hashes = blocks.select(F.xxhash64("id").alias("sent"))
    if blocks.count() <= MOST_SENT:
        hashes = F.broadcast(hashes)
    return items.join(hashes, F.xxhash64("id") == F.col("sent"), "left_semi")


def verified_links(items: DataFrame, blocks: DataFrame,
                   verify: Callable[[list, Groups], list[tuple[int, int]]],
                   part_rows: int = PART_ROWS, *, together: bool = False) -> DataFrame:
    """Links ``(a, b)`` whose components are those of all true links.

    ``items`` has ``id`` and ``value``. ``verify(values, groups)`` returns the
    links it finds between positions of a block, joining them in ``groups``;
    it may skip pairs that ``groups`` already joins. With ``together`` it gets
    many small blocks at once. An item may be in several blocks, each named by
    its smallest id.
    """
    sizes = blocks.groupBy("block").agg(F.count(F.lit(1)).alias("members"))
    placed = materialise(block_members(items, blocks).join(blocks, "id").join(sizes, "block")
                         .withColumn("parts", F.ceil(F.col("members") / part_rows).cast("int")), "members")
    total = blocks.count()
    spread = max(1, total // part_rows)
    # Small blocks share a cell; each part of a large block has its own.
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    cell = F.when(F.col("parts") > 1, F.xxhash64("block", "part")).otherwise(F.pmod(F.xxhash64("block"), F.lit(spread)))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    id_type = items.schema["id"].dataType.simpleString()

    def look(rows: pd.DataFrame) -> pd.DataFrame:
        a, b, settled = [], [], []
        small = (rows["parts"] == 1) & together
        blocks = [block for _, block in rows[~small].groupby(["block", "part"], sort=False)]
        for block in blocks + [rows[small]] * bool(small.any()):
            block = block.drop_duplicates("id").sort_values("id")
            ids, groups = block["id"].tolist(), Groups(len(block))
            known: dict = {}
            for i, group in enumerate(block["known"]):
                if not pd.isna(group):
                    groups.join(i, known.setdefault(group, i))
            found = verify(block["value"].tolist(), groups)
            hub = next((i for i, x in enumerate(ids) if x == block["block"].iloc[0]), None)
            for i, j in found:
                a.append(ids[i])
                b.append(ids[j])
                settled.append(None)
            if hub is not None and block["parts"].iloc[0] > 1:
                names = {groups.find(hub): ids[hub]}
                for i in range(len(ids)):
                    if i != hub:
                        a.append(ids[i])
                        b.append(names.setdefault(groups.find(i), ids[i]))
                        settled.append(ids[hub])
        return pd.DataFrame({"a": a, "b": b, "settled": settled}, dtype=object)

    schema = f"a {id_type}, b {id_type}, settled {id_type}"
    run = lambda df: df.withColumn("cell", cell).groupBy("cell").applyInPandas(look, schema)
    unknown = F.lit(None).cast(id_type)
    members = placed.withColumn("part", part.cast("int")).withColumn("known", unknown)
    hubs = placed.where("id = block and parts > 1").withColumn("part", every).withColumn("known", unknown)
    first = materialise(run(members.unionByName(hubs)), "links")
    links = first.where("a != b").select("a", "b")
    large = placed.where("parts > 1 and id != block")
    if large.isEmpty():
        return links
    # The groups found so far, named by one of their items, need no second look inside.
    large = large.join(first.where("settled is not null")
                       .select(F.col("a").alias("id"), F.col("b").alias("known"), F.col("settled").alias("block")), ["id", "block"])
    guests = large.where("known != block")
    guest_parts = materialise(guests.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias("guest_parts")), "guests")
    # Parts of linked items are numbered from 0, those of guests from ``parts``.
    last = F.col("parts") + F.col("guest_parts") - 1
    own_guest = (F.col("parts") + F.pmod(F.xxhash64("id"), F.col("guest_parts"))).cast("int")
    settled = (large.where("known = block").join(guest_parts, "block")
               .withColumn("own", part.cast("int")).withColumn("other", F.explode(F.sequence("parts", last))))
    guests = (guests.join(guest_parts, "block")
              .withColumn("own", own_guest).withColumn("other", F.explode(F.sequence(F.lit(0), last))).where("own != other"))
    pair = F.least("own", "other").cast("bigint") * (last + 1) + F.greatest("own", "other")
    pairs = settled.unionByName(guests).withColumn("part", pair).drop("own", "other", "guest_parts")
    return links.union(materialise(run(pairs), "links").select("a", "b"))
