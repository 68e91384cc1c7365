"""Ranked search of a corpus for a set of query texts, term by term.

Documents are held in blocks of bounded size, queries in bundles. The terms
of the queries are shared out among four owners, the rarest terms first. For
every block a bundle of queries passes from owner to owner: each cogroup
joins the bundle's accumulators, the scores that documents of the block have
so far, with the owner's postings in that block and adds its share. A document
is let go once the terms still to come can't lift it above the best ``top`` of
its block, so accumulators stay few when the frequent terms come.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreline.llm.storage import materialise
from shoreline.llm.text import checksum, number_bitmap

BLOCK_DOCS = 4096
BUNDLE_QUERIES = 256
OWNER_SHARES = (0.001, 0.01, 0.1)  # an owner's terms occur in at most this share of the documents
FILTER_BITS = 1 << 22
STEP = 1 << 20  # bytes of a text split at once
# Bytes of terms, lower-cased; all others part them. Bytes from 128 on belong to non-ASCII letters.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def count_terms(text: str) -> Counter:
    """How often each term occurs in a text."""
    data, counts, start = text.encode().translate(FOLD), Counter(), 0
    while start < len(data):
        end = data.find(b" ", start + STEP)
        end = len(data) if end < 0 else end
        counts.update(data[start:end].split())
        start = end
    return counts


def numbered_queries(queries: DataFrame) -> DataFrame:
    """``(query, text, bundle, place)``: queries dealt into bundles, numbered inside each."""
    bundles = max(1, -(-queries.count() // BUNDLE_QUERIES))
    dealt = queries.withColumn("bundle", F.pmod(F.xxhash64("query"), F.lit(bundles)).cast("int"))
    return dealt.withColumn("place", F.row_number().over(Window.partitionBy("bundle").orderBy("query", "text")) - 1)


def query_terms(queries: DataFrame) -> DataFrame:
    """``(bundle, place, term, times)`` of numbered queries."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(b, p, term.decode(), n) for b, p, text in zip(batch["bundle"], batch["place"], batch["text"])
                    for term, n in count_terms(text).items()]
            yield pd.DataFrame(rows, columns=["bundle", "place", "term", "times"])

    return (queries.select("bundle", "place", "text").where("text is not null")
            .mapInPandas(split, "bundle int, place int, term string, times bigint"))


def index_blocks(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Postings by block, and a row without term that lists the documents of each block.

    ``docs`` are positions in the block, ``counts`` the occurrences there; in
    rows without term ``ids`` are the documents and ``counts`` their lengths.
    Only terms that ``wanted`` lets through are indexed.
    """
    id_type = docs.schema["id"].dataType.simpleString()

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = None
        for batch in batches:
            for start in range(0, len(batch), BLOCK_DOCS):
                part = batch.iloc[start:start + BLOCK_DOCS]
                block = int(part["task"].iloc[0]) << 32 if block is None else block + 1
                lengths, postings = [], defaultdict(lambda: ([], []))
                for i, text in enumerate(part["text"]):
                    found = count_terms(text)
                    lengths.append(found.total())
                    for term, n in found.items():
                        if wanted[zlib.crc32(term) % FILTER_BITS]:
                            places, counts = postings[term]
                            places.append(i)
                            counts.append(n)
                rows = [(block, None, None, lengths, part["id"].astype(object).where(part["id"].notna(), None).tolist())]
                rows += [(block, term.decode(), places, counts, None) for term, (places, counts) in postings.items()]
                yield pd.DataFrame(rows, columns=["block", "term", "docs", "counts", "ids"])

    rows = docs.select("id", F.coalesce("text", F.lit("")).alias("text"), F.spark_partition_id().alias("task"))
    return materialise(rows.mapInPandas(index, f"block bigint, term string, docs array<int>, counts array<bigint>, ids array<{id_type}>"), "postings")


def owner_stage(owner: int, top: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    return lambda passed, postings: add_owner(owner, top, passed, postings)


def add_owner(owner: int, top: int, passed: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
    """Add one owner's postings of a block to the accumulators of a bundle."""
    if passed.empty:
        return passed
    state = passed.iloc[0]
    norms, rest = state["norms"], np.array([r[owner] for r in state["rest"]])
    scores = np.zeros((len(rest), len(norms)), np.int64)
    scores[state["query"], state["doc"]] = state["score"]
    for weight, places, times, docs, counts in zip(*(postings[c] for c in ("weight", "places", "times", "docs", "counts"))):
        impact = 1_000_000_000 * counts // (1000 * counts + 12 * norms[docs])
        scores[np.ix_(places, docs)] += np.outer(times * weight, impact)
    # With at least ``top`` documents at or above the bar, what can't reach it is out for good.
    bar = np.partition(scores, -top, axis=1)[:, -top] if len(norms) > top else np.zeros(len(rest), np.int64)
    query, doc = np.nonzero((scores > 0) & (scores + rest[:, None] >= bar[:, None]))
    out = passed.iloc[:1].copy()
    for name, values in (("query", query.astype(np.int32)), ("doc", doc.astype(np.int32)), ("score", scores[query, doc])):
        out[name] = pd.Series([values], index=out.index, dtype=object)
    return out


def search(docs: DataFrame, queries: DataFrame, top: int = 20, id_column: str = "doc_id", text_column: str = "text",
           query_id_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """The ``top`` best documents for each query: its id, ``rank``, document id, ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with
    A-Z lower-cased. Rare terms weigh more, repeats in a document count less
    and less, long documents need more of them; all in whole numbers, so
    reruns and partitionings agree. Equal scores go by document id, null
    last. Only scores above 0 are returned: null or empty texts and queries
    have none. Rows that repeat an id are documents of their own, queries
    that repeat an id are answered as one list.
    """
    asked = numbered_queries(queries.select(F.col(query_id_column).alias("query"), F.col(query_text_column).alias("text")))
    asked = materialise(asked, "queries")
    terms = materialise(query_terms(asked), "terms")
    wanted = np.unpackbits(number_bitmap(terms, checksum(F.col("term"), FILTER_BITS), FILTER_BITS), bitorder="little").view(bool)
    index = index_blocks(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), wanted)
    blocks, postings = index.where("term is null"), index.where("term is not null").drop("ids")

    length = F.explode("counts").alias("length")
    n_docs, n_terms = blocks.select(length).where("length > 0").agg(F.count("length"), F.coalesce(F.sum("length"), F.lit(0))).first()
    known = postings.groupBy("term").agg(F.sum(F.size("docs")).alias("df"), F.max(F.array_max("counts")).alias("most"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))).cast("bigint")
    owner = sum(((F.col("df") > share * n_docs).cast("int") for share in OWNER_SHARES), F.lit(0))
    shared = materialise(terms.join(known, "term").select("*", weight.alias("weight"), owner.alias("owner")), "weights")
    dealt = shared.groupBy("bundle", "owner", "term", "weight").agg(F.collect_list(F.struct("place", "times")).alias("q")).select(
        "bundle", "owner", "term", "weight", F.col("q.place").alias("places"), F.col("q.times").alias("times"))

    # The most that the owners after each one can add: no norm is below 75.
    most = F.expr("times * weight * ((1000000000 * most) div (1000 * most + 900))")
    owners = range(len(OWNER_SHARES) + 1)
    later = shared.groupBy("bundle", "place").agg(F.array(*[F.sum(F.when(F.col("owner") > o, most).otherwise(0)) for o in owners]).alias("rest"))
    bundles = (asked.join(later, ["bundle", "place"], "left").groupBy("bundle")
               .agg(F.array_sort(F.collect_list(F.struct("place", "query", F.coalesce("rest", F.array(*[F.lit(0).cast("bigint")] * len(owners))).alias("rest")))).alias("q"))
               .select("bundle", F.col("q.query").alias("queries"), F.col("q.rest").alias("rest")))
    norm = F.expr(f"transform(counts, n -> 75 + (25 * n * {n_docs}) div {max(n_terms, 1)})")
    last_bundle = F.lit(asked.agg(F.max("bundle")).first()[0] or 0)
    passed = (blocks.select("block", F.explode(F.sequence(F.lit(0), last_bundle)).alias("bundle"), "ids", norm.alias("norms")).join(bundles, "bundle")
              .select("block", "bundle", "ids", "norms", "queries", "rest", F.array().cast("array<int>").alias("query"),
                      F.array().cast("array<int>").alias("doc"), F.array().cast("array<bigint>").alias("score")))
    schema = passed.schema
    for o in owners:
        held = postings.join(dealt.where(F.col("owner") == o), "term").select(
            F.col("block").alias("block"), F.col("bundle").alias("bundle"), "weight", "places", "times", "docs", "counts")
        passed = passed.groupBy("block", "bundle").cogroup(held.groupBy("block", "bundle")).applyInPandas(owner_stage(o, top), schema)

    hits = passed.select("ids", "queries", F.explode(F.arrays_zip("query", "doc", "score")).alias("hit")).select(
        F.get("queries", "hit.query").alias(query_id_column), F.get("ids", "hit.doc").alias(id_column), F.col("hit.score"))
    best = Window.partitionBy(query_id_column).orderBy(F.desc("score"), F.col(id_column).asc_nulls_last())
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select(query_id_column, "rank", id_column, "score"))
