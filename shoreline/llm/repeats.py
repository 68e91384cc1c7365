"""Removing passages that occur more than once, byte for byte.

Any two equal strings of ``length`` bytes hold the same lowest-hashed gram, so
only such anchors, about one in eighty bytes, are compared across the corpus.
Where the whole surroundings of an anchor recur, all of them are repeated.
Where they differ, a suffix array of the surroundings decides: a stack scan
over common prefixes gives the intervals of occurrences that continue alike
to the right, and inside each the occurrences that also differ or agree to the
left give the maximal repeats, with every occurrence. An anchor with very many
different surroundings is not gathered; its windows are counted by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreline.llm.storage import materialise

GRAM = 40
STEP = 1 << 18  # bytes of a text hashed at once
MOST_CONTEXTS = 20_000  # contexts of one anchor that a task gathers, 7 MB of text
BASE = 0x9E3779B97F4A7C15


def powers(base: int) -> np.ndarray:
    """Powers of ``base`` modulo 2 ** 64, from 0."""
    factors = np.full(STEP + 8192, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


POWERS, INVERSES = powers(BASE), powers(pow(BASE, -1, 2 ** 64))


def sliding(values: np.ndarray, width: int, best: np.ufunc, fill: int) -> np.ndarray:
    """``best`` over each run of ``width`` values, in linear time."""
    n = len(values)
    padded = np.full(-(-n // width) * width, fill, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    back = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[:n - width + 1], ahead[width - 1:n])


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of grams that are lowest in some string of ``length`` bytes."""
    places, hashes, width, top = [], [], length - GRAM + 1, 2 ** 64 - 1
    for start in range(0, max(0, len(data) - length + 1), STEP):
        part = np.frombuffer(data, np.uint8, min(STEP + length - 1, len(data) - start), start)
        sums = np.concatenate([[np.uint64(0)], np.cumsum((part + np.uint64(1)) * POWERS[:len(part)], dtype=np.uint64)])
        h = (sums[GRAM:] - sums[:-GRAM]) * INVERSES[:len(part) - GRAM + 1]
        h ^= h >> np.uint64(29)
        lowest = sliding(h, width, np.minimum, top)
        around = np.concatenate([np.zeros(width - 1, np.uint64), lowest, np.zeros(width - 1, np.uint64)])
        chosen = np.flatnonzero(sliding(around, width, np.maximum, 0) == h)
        places.append(chosen + start)
        hashes.append(h[chosen])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    every, first = np.unique(np.concatenate(places), return_index=True)
    return every, np.concatenate(hashes)[first]


def common_prefixes(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row with the next."""
    differ = rows[1:] != rows[:-1]
    return np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1]), np.minimum(sizes[1:], sizes[:-1]))


def prefix_intervals(prefixes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(prefix, first, last)`` of each interval of a sorted suffix list, innermost first."""
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*prefixes.tolist(), -1]):
        first = i
        while stack and stack[-1][0] > depth:
            inner, first = stack.pop()
            yield inner, first, i
        if depth >= 0 and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def byte_rows(parts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    joined = b"".join(p.ljust(width, b"\0") for p in parts)
    return np.frombuffer(joined, np.uint8).reshape(len(parts), width), np.array([len(p) for p in parts])


def repeat_spans(lefts: list[bytes], rights: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far each occurrence of an anchor is part of a repeat, to the left and to the right.

    Zero on both sides where no string of ``length`` bytes around the anchor
    is shared with another occurrence.
    """
    right, right_size = byte_rows(rights, length)
    left, left_size = byte_rows([x[::-1] for x in lefts], length - GRAM)
    order = np.array(sorted(range(len(rights)), key=lambda i: rights[i]))
    rank = np.empty(len(lefts), int)
    rank[sorted(range(len(lefts)), key=lambda i: lefts[i][::-1])] = np.arange(len(lefts))
    before, after = np.zeros(len(lefts), int), np.zeros(len(lefts), int)
    for prefix, first, last in prefix_intervals(common_prefixes(right[order], right_size[order])):
        members = order[first:last + 1]
        members = members[np.argsort(rank[members])]
        shared = common_prefixes(left[members], left_size[members])
        reach = np.maximum(np.concatenate([[-1], shared]), np.concatenate([shared, [-1]]))
        long_enough = reach + prefix >= length
        chosen = members[long_enough]
        before[chosen] = np.maximum(before[chosen], reach[long_enough])
        after[chosen] = np.maximum(after[chosen], prefix)
    return before, after


def merged_spans(starts, ends) -> list[tuple[int, int]]:
    """Union of half-open spans, touching ones joined."""
    out: list[list[int]] = []
    for start, end in sorted(zip(starts, ends)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(x) for x in out]


def _repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``(id, start, end)`` of repeated bytes, overlapping."""
    side = length - GRAM
    id_type = docs.schema["id"].dataType.simpleString()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part, out = batch.iloc[start:start + 1000], []
                for doc, text in zip(part["id"], part["text"]):
                    data = text.encode()
                    places, grams = anchors(data, length)
                    around = [xxhash.xxh3_64_intdigest(data[max(0, p - side):p + length], seed=min(p, side)) for p in places.tolist()]
                    out.append(pd.DataFrame({"id": doc, "at": places, "gram": grams.view(np.int64),
                                             "around": np.array(around, np.uint64).view(np.int64)}))
                yield pd.concat(out)

    found = materialise(docs.mapInPandas(find, f"id {id_type}, at bigint, gram bigint, around bigint"), "anchors")
    often = found.groupBy("gram").count().where("count > 1").select("gram")
    shared = materialise(found.join(often, "gram"), "shared")
    contexts = shared.groupBy("gram", "around").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "at")).alias("one"))
    variety = contexts.groupBy("gram").agg(F.count(F.lit(1)).alias("variety"))
    contexts = materialise(contexts.join(variety, "gram"), "contexts")
    whole = (shared.join(contexts.where("n > 1").select("gram", "around"), ["gram", "around"])
             .select("id", F.greatest(F.col("at") - side, F.lit(0)).alias("start"), (F.col("at") + length).alias("end")))

    # Only anchors with different surroundings need their text.
    wanted = (contexts.where("variety > 1").select("one.id", F.struct("gram", "one.at", "variety").alias("anchor"))
              .groupBy("id").agg(F.collect_list("anchor").alias("wanted")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, wanted in zip(batch["id"], batch["text"], batch["wanted"]):
                data = text.encode()
                rows += [(doc, a["at"], a["gram"], a["variety"], data[max(0, a["at"] - side):a["at"]], data[a["at"]:a["at"] + length]) for a in wanted]
            yield pd.DataFrame(rows, columns=["id", "at", "gram", "variety", "left", "right"])

    cuts = materialise(docs.join(wanted, "id").mapInPandas(
        cut, f"id {id_type}, at bigint, gram bigint, variety bigint, left binary, right binary"), "cuts")

    def scan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("gram", kind="stable")
        grams, out = rows["gram"].to_numpy(), []
        bounds = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1], [True]]))
        lefts, rights = rows["left"].tolist(), rows["right"].tolist()
        before, after = np.zeros(len(rows), int), np.zeros(len(rows), int)
        for a, b in zip(bounds, bounds[1:]):
            before[a:b], after[a:b] = repeat_spans(lefts[a:b], rights[a:b], length)
        return pd.DataFrame({"id": rows["id"], "start": rows["at"] - before, "end": rows["at"] + after})[before + after >= length]

    few = cuts.where(F.col("variety") <= MOST_CONTEXTS)
    cells = max(1, few.count() // 20_000)
    span = f"id {id_type}, start bigint, end bigint"
    scanned = few.groupBy(F.pmod(F.xxhash64("gram"), F.lit(cells)).alias("cell")).applyInPandas(scan, span)

    text = F.concat("left", "right")
    offsets = F.sequence(F.lit(0), F.octet_length(text) - length)
    windows = (cuts.where(F.col("variety") > MOST_CONTEXTS)
               .select("id", (F.col("at") - F.octet_length("left")).alias("from"), text.alias("text"), F.explode(offsets).alias("offset"))
               .select("id", (F.col("from") + F.col("offset")).alias("start"),
                       F.md5(F.substring("text", F.col("offset") + 1, F.lit(length))).alias("window")))
    # A string may hold several anchors, so only different places count.
    seen = windows.groupBy("window").agg(F.min(F.struct("id", "start")).alias("a"), F.max(F.struct("id", "start")).alias("b")).where("a != b")
    counted = windows.join(seen.select("window"), "window").select("id", "start", (F.col("start") + length).alias("end"))
    return whole.union(scanned).union(counted)


def remove_repeats(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``text`` left as bytes, ``n_bytes``, ``n_removed``, ``n_spans``.

    Every byte inside a string of ``length`` bytes that also starts at another
    place, in the same or another document, is removed; overlapping strings
    count and all are judged on the input. Null counts as empty, and nothing
    is repeated in texts shorter than ``length``. Ids must be unique and not
    null: rows that repeat one are read as one document each time.
    """
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    spans = materialise(_repeated_spans(source, length), "spans")
    lists = spans.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def strip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                data, kept, at = text.encode(), [], 0
                runs = merged_spans([s["start"] for s in spans], [min(s["end"], len(data)) for s in spans]) if spans is not None else []
                for start, end in runs:
                    kept.append(data[at:start])
                    at = end
                kept.append(data[at:])
                rows.append((b"".join(kept), len(data), sum(e - s for s, e in runs), len(runs)))
            yield pd.DataFrame(rows, columns=["text", "n_bytes", "n_removed", "n_spans"]).assign(id=batch["id"].to_numpy())

    id_type = source.schema["id"].dataType.simpleString()
    return (source.join(lists, "id", "left")
            .mapInPandas(strip, f"text binary, n_bytes bigint, n_removed bigint, n_spans bigint, id {id_type}")
            .select(F.col("id").alias(id_column), "text", "n_bytes", "n_removed", "n_spans"))
