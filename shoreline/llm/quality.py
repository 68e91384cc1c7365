"""Quality scores learnt from overlapping heuristics, without labels.

Several heuristic labellers vote ``bad``, ``good`` or nothing on each text.
Expectation-maximisation estimates how often each labeller is right from the
counts of vote patterns over all documents, and gives every pattern a
posterior. A linear scorer over hashed character pairs is then trained on the
posteriors of a bounded sample, and scores every document over its whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 8000  # bound of the sample the scorer is trained on
HASHED = 512
LABELLERS = ("symbols", "capitals", "repetition", "separators", "prose")
BAD, NONE, GOOD = 0, 1, 2
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LETTER = np.array([chr(i).isalpha() and i < 128 or i >= 128 for i in range(256)])
CAPITAL = np.array([65 <= i <= 90 for i in range(256)])
STOP = np.isin(np.arange(256), [ord(c) for c in ".,;:!?'\"-()"])
SYMBOL = ~(SPACE | LETTER | STOP | np.isin(np.arange(256), range(48, 58)))


def text_shares(text: str) -> np.ndarray:
    """Shares of symbols, capitals, repeated words and lone symbols, over the whole text."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    visible, letters = max(1, counts[~SPACE].sum()), max(1, counts[LETTER].sum())
    different = set(words)
    alone = sum(words.count(w) for w in different if len(w) == 1 and SYMBOL[w[0]])
    return np.array([counts[SYMBOL].sum() / visible, counts[CAPITAL].sum() / letters,
                     1 - len(different) / max(1, len(words)), alone / max(1, len(words))])


def vote_pattern(shares: np.ndarray) -> int:
    """The labellers' votes as the digits of a base-3 number."""
    symbols, capitals, repeated, alone = shares
    plain = symbols < 0.02 and capitals < 0.2 and repeated < 0.6
    cast = [BAD if symbols > 0.1 else NONE,
            BAD if capitals > 0.4 else NONE,
            BAD if repeated > 0.8 else NONE,
            BAD if alone > 0.15 else NONE,
            GOOD if plain else BAD if symbols > 0.05 or capitals > 0.3 or repeated > 0.9 else NONE]
    return int("".join(map(str, cast)), 3)


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Posterior probability of good quality for each vote pattern.

    Each labeller has its own chance of each vote given the true class. The
    start calls a pattern bad when any labeller does.
    """
    good = np.where((patterns == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        weights = np.stack([counts * (1 - good), counts * good])
        chances = np.log(weights.sum(axis=1, keepdims=True) + 1.0)
        for labeller in range(patterns.shape[1]):
            chance = np.stack([np.bincount(patterns[:, labeller], w, minlength=3) for w in weights]) + 0.1
            chance /= chance.sum(axis=1, keepdims=True)
            chances = chances + np.log(chance[:, patterns[:, labeller]])
        good = 1 / (1 + np.exp(np.clip(chances[0] - chances[1], -50, 50)))
    return good


def features(text: str, shares: np.ndarray) -> np.ndarray:
    """Hashed shares of character pairs, the text's shares, and a constant."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    pairs = np.zeros(HASHED)
    for start in range(0, max(len(data) - 1, 0), 1 << 20):
        part = data[start:start + (1 << 20) + 1]
        pairs += np.bincount(((part[:-1] * 257 + part[1:]) * np.uint32(2654435761) >> np.uint32(23)), minlength=HASHED)
    return np.concatenate([np.sqrt(pairs / max(1, pairs.sum())), 2 * shares, [1.0]])


def fit_scorer(rows: np.ndarray, posterior: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> np.ndarray:
    """Logistic regression on soft labels, both classes weighing the same."""
    balance = posterior / max(posterior.sum(), 1e-9) + (1 - posterior) / max((1 - posterior).sum(), 1e-9)
    balance /= balance.sum()
    w, speed = np.zeros(rows.shape[1]), np.zeros(rows.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -50, 50)))
        speed = 0.9 * speed + rows.T @ (balance * (p - posterior)) + penalty * w
        w -= 2.0 * speed
    return w


def quality_scorer(texts: DataFrame, threshold: float = 0.5, training_rows: int = TRAINING_ROWS) -> Callable[[Column], Column]:
    """Learn from the column ``text`` and return a function that scores a text column.

    Its result is a struct of ``posterior``, ``score`` and ``kept``. The scorer
    is fitted on a random sample of about ``training_rows`` texts.
    """
    @F.pandas_udf("int")
    def vote(batch: pd.Series) -> pd.Series:
        return pd.Series([vote_pattern(text_shares(t)) for t in batch], dtype="int32")

    counted = texts.groupBy(vote("text").alias("pattern")).count().orderBy("pattern").collect()  # at most 3 ** labellers rows
    codes = [r["pattern"] for r in counted]
    patterns = np.array([[int(c) for c in np.base_repr(p, 3).zfill(len(LABELLERS))] for p in codes], int).reshape(-1, len(LABELLERS))
    good = dict(zip(codes, fit_labellers(patterns, np.array([r["count"] for r in counted], float)).tolist()))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(t, text_shares(t)) for t in batch["text"] if t.split()]
            yield pd.DataFrame({"row": [features(*t).astype(np.float32).tobytes() for t in texts],
                                "good": [good[vote_pattern(shares)] for _, shares in texts]})

    share = training_rows / max(1, sum(r["count"] for r in counted))
    sample = texts.where(F.rand(seed=1) < share).mapInPandas(measure, "row binary, good double").toPandas()
    rows = np.stack([np.frombuffer(r, np.float32) for r in sample["row"]]).astype(float) if len(sample) else np.zeros((1, HASHED + 5))
    weights = fit_scorer(rows, sample["good"].to_numpy() if len(sample) else np.ones(1))

    @F.pandas_udf("posterior double, score double, kept boolean")
    def score(batch: pd.Series) -> pd.DataFrame:
        texts = [(t, text_shares(t)) for t in batch]
        sums = np.array([features(*t) @ weights if t[0].split() else -np.inf for t in texts], float)
        scores = 1 / (1 + np.exp(np.clip(-sums, -50, np.inf)))
        return pd.DataFrame({"posterior": [good[vote_pattern(shares)] for _, shares in texts], "score": scores, "kept": scores >= threshold})

    return lambda text: score(F.coalesce(text, F.lit("")))


def score_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  threshold: float = 0.5, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per document: id, ``posterior``, ``score`` and ``kept``.

    ``posterior`` is the labellers' joint verdict, ``score`` the scorer's
    chance of good quality; documents below ``threshold`` are not kept. A
    null text counts as empty; texts without words score 0 and are not kept.
    Repeated rows are scored alike, whatever their ids. An empty table gives
    no rows.
    """
    scorer = quality_scorer(docs.select(F.coalesce(text_column, F.lit("")).alias("text")), threshold, training_rows)
    return docs.select(id_column, scorer(F.col(text_column)).alias("verdict")).select(id_column, "verdict.*")
