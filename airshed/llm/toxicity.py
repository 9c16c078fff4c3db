"""Predict toxicity categories with a chain of linear classifiers.

Categories are predicted one after another. Each linear model sees the words
of a text and the probabilities of the categories before it. In training,
those are out-of-fold predictions, so a later model learns from earlier
probabilities as uncertain as they will be on new texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.sources.workspace import checkpointed

_WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that stand for a word's inflected forms.
STEMS = (3, 4, 5)


def terms(text: str) -> set[str]:
    """The distinct words of a text, in lower case, and their beginnings."""
    found = set(_WORD.findall(text.lower()))
    return found | {w[:k] + "*" for w in found for k in STEMS if len(w) > k}


class Link(NamedTuple):
    """One category's model: terms and their weights, weights of earlier probabilities, bias."""

    category: str
    weights: dict[str, float]
    earlier: list[float]
    bias: float


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 15) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, the last one being the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    if not len(y) or y.min() == y.max():
        w[-1] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
        return w
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = _logistic(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _telling(counts: pd.DataFrame, category: str, rows: int, positive: int, n: int) -> list[str]:
    """The ``n`` terms whose presence depends most on the category, by chi-square."""
    a, df = counts[category].to_numpy(float), counts["rows"].to_numpy(float)
    expected = df * positive / max(rows, 1)
    spread = df * positive * (rows - df) * (rows - positive) / max(rows, 1) ** 3
    chi = np.where(spread > 0, (a - expected) ** 2 / np.maximum(spread, 1e-9), 0)
    best = np.lexsort((counts["term"].to_numpy(str), -chi))[:n]
    return [str(counts["term"].iloc[i]) for i in best if chi[i] > 0]


def fit_chain(
    docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], id_col: str = "doc_id", text_col: str = "text", max_rows: int = 20_000, n_terms: int = 160, folds: int = 3
) -> list[Link]:
    """Fit one model per category, in the order given, on at most ``max_rows`` labelled rows.

    ``labels`` has ``id_col`` and a 0/1 column per category. The rows are those
    whose ids hash lowest, so the same data give the same model. Rows with a
    null label are left out. A category with a single label value, or without
    any labelled rows, gets a constant probability.
    """
    names = [f"y{i}" for i in range(len(categories))]
    known = labels.select(F.col(id_col).alias("id"), *[F.col(c).cast("int").alias(y) for c, y in zip(categories, names, strict=True)]).dropna()
    sample = known.orderBy(F.xxhash64("id"), *names).limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # the sample has at most max_rows rows of a few numbers each
    rows = checkpointed(texts.join(F.broadcast(sample), "id"))

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            seen, hits = Counter(), [Counter() for _ in names]
            for text, *y in part[["text", *names]].itertuples(index=False):
                own = terms(text)
                seen.update(own)
                for hit, value in zip(hits, y, strict=True):
                    if value:
                        hit.update(own)
            yield pd.DataFrame({"term": list(seen), "rows": list(seen.values())} | {n: [h[t] for t in seen] for n, h in zip(names, hits, strict=True)})

    spec = "term string, rows long, " + ", ".join(f"{n} long" for n in names)
    counts = rows.mapInPandas(count, spec).groupBy("term").agg(*[F.sum(c).alias(c) for c in ["rows", *names]]).where("rows >= 3")
    total = rows.agg(F.count("*").alias("rows"), *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names]).first()
    # only terms that depend on a category by more than chance can be chosen
    apart = " or ".join(f"abs({n} - rows * {total[n]} / {max(total['rows'], 1)}D) > 2 * sqrt(rows * {total[n]} / {max(total['rows'], 1)}D)" for n in names)
    table = counts.where(apart).toPandas()
    chosen = [_telling(table, n, total["rows"], total[n], n_terms) for n in names]
    index = {t: i for i, t in enumerate(dict.fromkeys(t for c in chosen for t in c))}

    def encode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            part["at"] = [[index[t] for t in terms(text) if t in index] for text in part.pop("text")]
            yield part[["id", *names, "at"]]

    kind = texts.schema["id"].dataType.simpleString()
    found = rows.mapInPandas(encode, f"id {kind}, {', '.join(f'{n} int' for n in names)}, at array<int>").toPandas()
    x = np.zeros((len(found), len(index)), np.float32)
    for i, at in enumerate(found["at"]):
        x[i, np.asarray(at, int)] = 1
    fold = pd.util.hash_array(found["id"].to_numpy()) % folds if len(found) else np.zeros(0, int)
    chain, earlier = [], np.zeros((len(found), 0))
    for category, name, own in zip(categories, names, chosen, strict=True):
        y = found[name].to_numpy(float)
        seen = np.column_stack([x[:, [index[t] for t in own]], earlier])
        w = _fit(seen, y)
        unseen = np.zeros(len(y))
        for k in range(folds):
            out = fold == k
            v = _fit(seen[~out], y[~out])
            unseen[out] = _logistic(seen[out] @ v[:-1] + v[-1])
        chain.append(Link(category, dict(zip(own, map(float, w), strict=False)), [float(v) for v in w[len(own) : -1]], float(w[-1])))
        earlier = np.column_stack([earlier, unseen])
    return chain


def probabilities(text: str, chain: list[Link]) -> list[float]:
    """The probability of each category of the chain for one text."""
    own, out = terms(text), []
    for link in chain:
        z = link.bias + sum(v * p for v, p in zip(link.earlier, out, strict=True))
        z += sum(w for t, w in link.weights.items() if t in own)
        out.append(float(_logistic(np.array(z))))
    return out


def score_toxicity(docs: DataFrame, chain: list[Link], text_col: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``into``, an array of the probabilities of the chain's categories.

    Whole texts are read, whatever their length. Null and empty texts get the
    probabilities of a text without words. A column named ``into`` is replaced.
    """

    @F.pandas_udf("array<double>")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([probabilities(t or "", chain) for t in texts])

    return docs.withColumn(into, score(F.col(text_col)))
