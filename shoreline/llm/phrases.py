"""Fixed phrases of a corpus, from a weighted de Bruijn graph of its words.

Nodes are sequences of ``LONGEST - 1`` words; an edge is a sequence of
``LONGEST`` words, joins the two nodes that overlap in it and weighs as often
as it occurs. Only edges are counted in the texts, once per word position;
positions near the end of a piece of text, where no full edge starts, leave
their shorter rest as a correction. The count of any shorter phrase then is
the flow through it: the weights of all edges and rests that begin with it.

No frequent phrase holds a rare one. So pairs of words are counted first, by a
checksum, then the triples made of frequent pairs, and edges are cut short
before a pair or triple that is certainly rare. That leaves few different
edges to shuffle and changes no count of a frequent phrase.

Where all flow of a node passes on to one next node, and that node gets no
other, the two belong to one unary path. Such paths are compacted into the
long fixed phrases that recur word for word.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoreline.llm.storage import materialise
from shoreline.llm.text import number_bitmap

LONGEST = 4
STEP = 1 << 21  # bytes of text counted at once
ROWS = 1000  # documents joined to one text
FILTER_BITS = 1 << 26
MIX = np.uint64(0x9E3779B97F4A7C15)
# A-Z in lower case, ends of pieces as line breaks and tabs as spaces.
FOLD = bytes(c + 32 if 65 <= c <= 90 else 10 if chr(c) in ".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in range(256))


def first_words(phrase: str, n: Column | int) -> Column:
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), n if isinstance(n, Column) else F.lit(n))


def last_words(phrase: str, n: Column | int) -> Column:
    return first_words(phrase, -n)


class Words:
    """The words of a stretch of folded text, as codes, and which follow each other in a piece."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        inside = (data != 32) & (data != 10)
        bounds = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = bounds[::2], bounds[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside])).dictionary_encode()
        self.codes, self.dictionary = words.indices.to_numpy().astype(np.int64), words.dictionary
        piece = np.searchsorted(np.flatnonzero(data == 10), starts)
        self.joined = np.append(piece[1:] == piece[:-1], False)[:len(starts)]

    def phrases(self, at: np.ndarray, n: int) -> pa.Array:
        """Text of the phrases of ``n`` words from the positions ``at``."""
        return pc.binary_join_element_wise(*(self.dictionary.take(pa.array(self.codes[at + i])) for i in range(n)), " ")

    def marks(self, n: int) -> np.ndarray:
        """A 32-bit mark of the ``n`` words from each position."""
        sums = np.array([zlib.crc32(w) for w in self.dictionary.cast(pa.binary()).to_pylist()] + [0], np.uint64)
        sums = sums[np.append(self.codes, np.full(n, -1))]
        mixed = np.zeros(len(self.codes), np.uint64)
        for i in range(n):
            mixed = (mixed + sums[i:i + len(mixed)]) * MIX
        return (mixed >> np.uint64(32)).astype(np.int64)

    def beginnings(self, frequent: tuple[np.ndarray, ...]) -> list[np.ndarray]:
        """For 2, 3, ... words: whether those from each position may be a frequent phrase.

        ``frequent`` has a bitmap of marks for 2 words and so on; the last
        result goes by the phrases a word shorter alone.
        """
        found = [self.joined]
        for n, bits in enumerate(frequent, 2):
            mark = self.marks(n) % FILTER_BITS
            found[-1] = may = found[-1] & (bits[mark >> 3] >> (mark & 7) & 1).astype(bool)
            found.append(may & np.append(may[1:], False)[:len(may)])
        return found


def count_marks(text: bytes, lang: str, *frequent: np.ndarray) -> Iterator[pd.DataFrame]:
    """Marks of the phrases a word longer than those in ``frequent``."""
    words = Words(text)
    marks, count = np.unique(words.marks(len(frequent) + 2)[words.beginnings(frequent)[-1]], return_counts=True)
    yield pd.DataFrame({"mark": marks, "f": count})


def count_edges(text: bytes, lang: str, *frequent: np.ndarray) -> Iterator[pd.DataFrame]:
    """Edges, and the shorter rests before ends of pieces and rare phrases."""
    words = Words(text)
    size = 1 + np.sum(words.beginnings(frequent), axis=0)
    codes = np.append(words.codes, np.zeros(LONGEST, int))
    _, pair = np.unique(codes[:-1] * len(words.dictionary) + codes[1:], return_inverse=True)
    for n in range(1, LONGEST + 1):
        at = np.flatnonzero(size == n)
        begin = pair[at] if n > 1 else codes[at]
        end = pair[at + 2] if n == 4 else codes[at + 2] if n == 3 else 0
        _, first, count = np.unique(begin * len(codes) + end, return_index=True, return_counts=True)
        yield pd.DataFrame({"lang": lang, "phrase": words.phrases(at[first], n).to_pandas(), "words": np.int32(n), "f": count})


def counted(docs: DataFrame, schema: str, count: Callable[..., Iterator[pd.DataFrame]], *args) -> DataFrame:
    """What ``count`` finds in the texts of each language, with ``f`` summed up per other columns."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (batch.iloc[i:i + ROWS] for batch in batches for i in range(0, len(batch), ROWS)):
            for lang, rows in part.groupby("lang"):
                text, start = "\n".join(rows["text"]).encode().translate(FOLD), 0
                while start < len(text):
                    end = text.find(b"\n", start + STEP)
                    end = len(text) if end < 0 else end
                    yield from count(text[start:end], lang, *args)
                    start = end

    found = docs.mapInPandas(run, f"{schema}, f bigint")
    return found.groupBy(found.columns[:-1]).agg(F.sum("f").alias("f"))


def phrase_counts(docs: DataFrame, least: int, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """``(lang, phrase, words, f)`` of all phrases of up to four words that occur ``least`` times.

    One more row per language has a null phrase and the number of all words.
    """
    texts = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).alias("text")).where("text is not null")
    frequent: list[np.ndarray] = []
    for _ in range(2, LONGEST):
        marks = counted(texts, "mark bigint", count_marks, *frequent).where(F.col("f") >= least)
        frequent.append(number_bitmap(marks, F.col("mark") % FILTER_BITS, FILTER_BITS))
    edges = counted(texts, "lang string, phrase string, words int", count_edges, *frequent)
    # Rare edges still count towards the flow of their beginnings.
    begins = F.array(*[F.when(F.col("words") > n, F.struct(first_words("phrase", n).alias("phrase"), F.lit(n).alias("words"))) for n in range(1, LONGEST)],
                     F.when((F.col("words") < LONGEST) | (F.col("f") >= least), F.struct("phrase", "words")),
                     F.struct(F.lit(None).cast("string").alias("phrase"), F.lit(0).alias("words")))
    flow = (edges.select("lang", "f", F.explode(F.array_compact(begins)).alias("p"))
            .groupBy("lang", "p.phrase", "p.words").agg(F.sum("f").alias("f")))
    return flow.where((F.col("f") >= least) | F.col("phrase").isNull())


def fixed_paths(counts: DataFrame) -> DataFrame:
    """``(lang, node, path)``: the compacted unary path that each node lies on, as text.

    A path has no rest along its way, so it is no longer than a piece of text
    and never a cycle.
    """
    nodes = counts.where(F.col("words") == LONGEST - 1).select("lang", F.col("phrase").alias("node"), F.col("f").alias("flow"))
    edges = counts.where(F.col("words") == LONGEST).select(
        "lang", "f", first_words("phrase", LONGEST - 1).alias("source"), last_words("phrase", LONGEST - 1).alias("node"))
    unary = (edges.join(nodes, ["lang", "node"]).where("f = flow").drop("flow")
             .join(nodes.select("lang", F.col("node").alias("source"), "flow"), ["lang", "source"]).where("f = flow"))
    # ``back`` nodes before each node lies ``start``; each round doubles the reach.
    steps = unary.select("lang", "node", F.col("source").alias("start"), F.lit(1).alias("back"))
    while True:
        steps = materialise(steps, "paths")
        further = steps.select("lang", F.col("node").alias("start"), F.col("start").alias("earlier"), F.col("back").alias("more"))
        if steps.join(further, ["lang", "start"], "left_semi").isEmpty():
            break
        steps = steps.join(further, ["lang", "start"], "left").select(
            "lang", "node", F.coalesce("earlier", "start").alias("start"), (F.col("back") + F.coalesce("more", F.lit(0))).alias("back"))
    added = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("back", last_words("node", 1).alias("word")))), lambda x: x["word"]), " ")
    paths = steps.groupBy("lang", "start").agg(F.concat_ws(" ", "start", added).alias("path"))
    on_path = steps.select("lang", "node", "start").union(paths.select("lang", F.col("start").alias("node"), "start"))
    return on_path.join(paths, ["lang", "start"]).select("lang", "node", "path")


def collocations(docs: DataFrame, least: int = 30, absorbed_percent: int = 80, top: int = 2000,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words per language whose words belong together.

    Columns: ``lang`` (``und`` for null), ``rank``, ``phrase``, ``a`` (its
    count), ``l`` and ``r`` (counts of its two parts at the weakest cut),
    ``n`` (all words of the language), ``score`` (``2000000 * a / (l + r)``,
    rounded down) and ``path``, the longer fixed phrase that a phrase of three or
    four words lies in, if any.
    A phrase is left out when a longer one takes up ``absorbed_percent`` of
    its occurrences. Null and empty texts have no words; repeated rows count
    each time; an empty table gives no rows.
    """
    counts = materialise(phrase_counts(docs, least, text_column, lang_column), "phrases")
    totals = counts.where("phrase is null").select("lang", F.col("f").alias("n"))
    known = counts.where("phrase is not null")
    candidates = known.where("words > 1")
    # Whatever a phrase loses to a longer one it also loses to one a word longer.
    inner = F.explode(F.array(first_words("phrase", F.col("words") - 1), last_words("phrase", F.col("words") - 1)))
    longer = candidates.where("words > 2").select("lang", inner.alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    free = (candidates.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (exact("longer") * 100 < exact("f") * absorbed_percent)))
    cuts = free.select("lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = (cuts.withColumn("left", first_words("phrase", F.col("k")))
            .withColumn("right", last_words("phrase", F.col("words") - F.col("k")))
            .join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]))
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang")
    ranked = ranked.withColumn("node", first_words("phrase", LONGEST - 1))
    padded = lambda c: F.concat(F.lit(" "), c, F.lit(" "))
    return (ranked.join(fixed_paths(counts), ["lang", "node"], "left")
            .select("lang", F.col("rank").cast("bigint"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score",
                    F.when(F.contains(padded("path"), padded("phrase")), F.col("path")).alias("path")))
