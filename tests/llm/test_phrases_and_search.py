"""Phrase mining, lexical search and token packing against plain versions."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoreline.llm import lexical_search
from shoreline.llm.lexical_search import search
from shoreline.llm.phrases import collocations, fixed_paths, phrase_counts
from shoreline.llm.sequence_packing import Packer, pack_sequences

SCHEMA = "doc_id long, text string, lang string, phrase string, score int, block int, term string, task int, rank int, f int"
ODD = [None, "", "  \n\t ", "a", "A  b\tc. a b c", "é à, Ü x", "x y z", "..;", "a b\x0bc d", " b c d e f"]


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "x", 1, 1, "t", 1, 1, 1) for i, text, lang in rows], SCHEMA).repartition(3)


def invented(rng, n):
    """Texts made up of few words, so that phrases recur, and a fixed sentence."""
    words = ["of", "the", "new", "york", "times", "in", "spite", "Of", "a", "b", "é"]
    fixed = "by the power vested in me i now"
    for i in range(n):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", ". ", "\t", "\n"]) for _ in range(rng.randint(0, 60)))
        yield text + (fixed if i % 3 == 0 else "") + rng.choice(["", ", so", " and"])


def plain_phrases(rows, least, top):
    f, n = defaultdict(Counter), Counter()
    low = {c: c + 32 for c in range(65, 91)}
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(low)):
            w = re.findall("[^ \t]+", piece)
            n[lang] += len(w)
            f[lang].update(tuple(w[i:i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    out = []
    for lang, c in f.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        gone = {q[i:i + k] for q, b in often.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * b >= 80 * c[q[i:i + k]]}
        found = []
        for p, a in often.items():
            if p not in gone:
                score, _, l, r = min((2000000 * a // (c[p[:k]] + c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def test_phrases(spark):
    rng = random.Random(3)
    rows = [(i, t, rng.choice(["en", "en", "fr", None])) for i, t in enumerate([*invented(rng, 400), *ODD, *ODD])]
    for least, top in ((30, 2000), (3, 7), (2, 500)):
        got = sorted(tuple(r)[:8] for r in collocations(table(spark, rows), least=least, top=top).collect())
        assert got == plain_phrases(rows, least, top) and got
    paths = fixed_paths(phrase_counts(table(spark, rows), 30)).where("lang = 'en'").collect()
    assert "power vested in me i now" in {r.path.removeprefix("by the ") for r in paths}
    assert collocations(table(spark, []), least=1).count() == 0


def plain_search(docs, items, top):
    split = lambda t: [x.translate({c: c + 32 for c in range(65, 91)}) for x in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    terms = {i: Counter(split(t)) for i, t, *_ in docs}
    n_docs, n_terms = sum(1 for t in terms.values() if t), sum(t.total() for t in terms.values())
    df = Counter(x for t in terms.values() for x in t)
    out = []
    for item, text in items:
        scores = []
        for i, t in terms.items():
            m = 75 + 25 * t.total() * n_docs // max(n_terms, 1)
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[x] + 1))) * (10 ** 9 * t[x] // (1000 * t[x] + 12 * m)) for x in split(text) if t[x])
            scores += [(-s, i)] if s else []
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:top])]
    return sorted(out)


def test_search(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) + rng.choice(["", "!", " É1-X"]) for _ in range(900)]
    docs = [(i, t, None) for i, t in enumerate([*texts, *ODD, *texts[:5], *[texts[7]] * 60])]
    items = [(i, t) for i, t in enumerate([*(" ".join(rng.choices(words, k=20)) for _ in range(12)), texts[7], texts[3].upper(), None, "", "nowhere", "w1 w1 é1"])]
    queries = spark.createDataFrame(items, "item_id long, text string")
    want = plain_search(docs, items, 20)
    monkeypatch.setattr(lexical_search, "STEP", 50)
    for size in (4096, 64):
        monkeypatch.setattr(lexical_search, "BLOCK_DOCS", size)
        monkeypatch.setattr(lexical_search, "BUNDLE_QUERIES", size // 8)
        assert sorted(map(tuple, search(table(spark, docs), queries).collect())) == want
    assert search(table(spark, []), queries).count() == 0
    assert search(table(spark, docs), queries.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


def check_packing(rows, texts, vocabulary, length=1024):
    """Every id of every document lies in one piece, and sequences have no gaps."""
    own = Tokenizer.from_file(vocabulary + ".json")
    sequences, docs = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        docs[r.doc_id].append(r)
    for parts in sequences.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end and size > 0
            end += size
        assert end == length or end & (end - 1) == 0 and end < length
    assert docs.keys() == texts.keys()
    for i, text in texts.items():
        ids = own.encode(text or "", add_special_tokens=False).ids + [0]
        end = 0
        for r in sorted(docs[i], key=lambda r: r.start):
            part = b"".join(x.to_bytes(4, "little") for x in ids[r.start:r.start + r.length])
            assert (r.start, r.doc_tokens, r.ids_crc32) == (end, len(ids), zlib.crc32(part))
            end += r.length
        assert end == len(ids)
    return len(sequences)


def test_token_sequences(spark, vocabulary, small_dir):
    given = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    odd = [*ODD, "<|endoftext|> is text <|endoftext|>", "  \n\n  x", "x" * 5000, " " * 100_000, "日本語 text \u0085 ١٢٣ ½ don't DON'T"]
    texts = given | {10 ** 6 + i: t for i, t in enumerate(odd)}
    got = pack_sequences(table(spark, [(i, t, None) for i, t in texts.items()]), vocabulary + ".tiktoken").collect()
    n = check_packing(got, texts, vocabulary)
    tokens = sum(r.length for r in got)
    assert n <= tokens // 1024 + 11 * 3  # at most ten short sequences for each task
    same = pack_sequences(table(spark, [(None, "a b", None)] * 50), vocabulary + ".tiktoken").collect()
    assert sum(r.length for r in same) == 150 and {r.doc_id for r in same} == {None}
    assert pack_sequences(table(spark, []), vocabulary + ".tiktoken").count() == 0


def test_level_with_least_squares_is_chosen():
    rng, packer, levels = random.Random(5), Packer(16), Counter()
    for i in range(500):
        size = rng.randint(1, 15)
        cost = {}
        for level in [0, *(x for x in levels if levels[x])]:
            if level + size <= 16:
                after = levels + Counter()
                after[level] -= level > 0
                after[level + size] += level + size < 16
                cost[level] = sum(v * v for v in after.values())
        level = min(cost, key=lambda x: (cost[x], -x))
        levels[level] -= level > 0
        levels[level + size] += level + size < 16
        packer.add(i, np.zeros(size, "<u4"))
        assert {k: len(v) for k, v in packer.open.items() if v} == {k: v for k, v in levels.items() if v}
    packer.close()
    fills = [sum(len(p.ids) for p in s) for s in packer.ready]
    assert fills.count(16) >= len(fills) - 4 and all(f & (f - 1) == 0 for f in fills)
