"""Toxicity grades by cumulative-link ordinal regression on sparse text features."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinseg.llm.samples import labelled_texts
from clinseg.sources.tables import read_table

#: Severity grades above "not toxic".
GRADES = 3
#: Features that the regression weighs, at most; those that tell the labels apart best.
FEATURES = 1000
#: Standard errors by which a feature's share among toxic texts has to differ from that among others.  It keeps words
#: out that met toxic texts by chance.
LEAST_LEAN = 3
#: Letters of the word beginnings that count as features, besides whole words: they catch inflected forms.
BEGINNINGS = (4, 5)

_WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


@dataclass
class OrdinalModel:
    """P(grade > k) = sigmoid(score - thresholds[k]), with one score for all thresholds."""

    weights: dict[str, float] = field(default_factory=dict)
    thresholds: Sequence[float] = (math.inf,)
    _words: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def features(self, text: str | None) -> dict[str, float]:
        """Log counts of the weighted features in the whole text."""
        found: Counter = Counter()
        known = self._words
        if len(known) > 100_000:
            known.clear()
        for word, count in Counter(_WORD.findall((text or "").lower())).items():
            mine = known.get(word)
            if mine is None:
                mine = known[word] = tuple(x for x in word_features(word) if x in self.weights)
            for x in mine:
                found[x] += count
        return {x: math.log1p(n) for x, n in found.items()}

    def above(self, text: str | None) -> list[float]:
        """The probabilities of a grade over 0, over 1 and so on."""
        score = sum(self.weights[x] * value for x, value in self.features(text).items())
        return [1 / (1 + math.exp(min(700.0, t - score))) for t in self.thresholds]


def severity_grades(features: np.ndarray, toxic: np.ndarray, tells: np.ndarray) -> np.ndarray:
    """Ordered grades from yes-or-no labels: toxic texts graded by how much of what tells toxic texts they hold.

    ``tells`` marks the features that are more common in toxic texts.  Toxic texts are split into ``GRADES`` grades at
    the quantiles of their sum over these features; the others have grade 0.
    """
    dose = features @ tells
    cuts = np.quantile(dose[toxic], np.arange(1, GRADES) / GRADES) if toxic.any() else []
    return np.where(toxic, 1 + np.searchsorted(cuts, dose, side="left"), 0)


def fit_ordinal(features: np.ndarray, grades: np.ndarray, steps: int = 600, penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds of the likeliest model, by gradient ascent (Adam) with a penalty on the weights."""
    count = int(grades.max())
    weights, first, gaps = np.zeros(features.shape[1]), np.zeros(1), np.zeros(count - 1)
    mean = square = np.zeros(len(weights) + count)
    for step in range(1, steps + 1):
        thresholds = first + np.concatenate([[0], np.cumsum(np.exp(gaps))])
        below = 1 / (1 + np.exp(np.clip(features @ weights - thresholds[:, None], -50, 50)))  # P(grade <= k)
        upper = np.vstack([below, np.ones(len(grades))])[grades, np.arange(len(grades))]
        lower = np.vstack([np.zeros(len(grades)), below])[grades, np.arange(len(grades))]
        likely = np.maximum(upper - lower, 1e-9)
        by_score = upper + lower - 1
        slope = below * (1 - below) / likely
        by_threshold = np.array([slope[k][grades == k].sum() - slope[k][grades == k + 1].sum() for k in range(count)]) / len(grades)
        tails = np.cumsum(by_threshold[::-1])[::-1]  # a gap moves all thresholds after it
        gradient = np.concatenate([features.T @ by_score / len(grades) - penalty * weights, tails[:1], tails[1:] * np.exp(gaps)])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, first, gaps = weights + move[: len(weights)], first + move[len(weights)], gaps + move[len(weights) + 1 :]
    return weights, first + np.concatenate([[0], np.cumsum(np.exp(gaps))])


def fit(texts: Sequence[str], toxic: Sequence[int]) -> OrdinalModel:
    """Fit the model on labelled texts.  Without texts of both kinds it finds nothing toxic."""
    marks = np.asarray(toxic, dtype=bool)
    if marks.all() or not marks.any():
        return OrdinalModel()
    of_toxic, of_all = Counter(), Counter()
    for text, mark in zip(texts, marks, strict=True):
        found = {x for word in set(_WORD.findall(text.lower())) for x in word_features(word)}
        of_all.update(found)
        if mark:
            of_toxic.update(found)
    names = sorted(x for x, n in of_all.items() if n > 1)
    n_toxic, n_other = marks.sum(), (~marks).sum()
    in_toxic = np.array([of_toxic[x] for x in names], dtype=float)
    in_other = np.array([of_all[x] for x in names], dtype=float) - in_toxic
    share = (in_toxic + in_other + 1) / (n_toxic + n_other + 2)
    lean = (in_toxic / n_toxic - in_other / n_other) / np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_other))
    best = np.argsort(-np.abs(lean), kind="stable")[: min(FEATURES, int((np.abs(lean) >= LEAST_LEAN).sum()))]
    model = OrdinalModel({names[i]: 0.0 for i in best})
    column = {x: i for i, x in enumerate(model.weights)}
    matrix = np.zeros((len(texts), len(column)))
    for row, text in enumerate(texts):
        for x, value in model.features(text).items():
            matrix[row, column[x]] = value
    weights, thresholds = fit_ordinal(matrix, severity_grades(matrix, marks, lean[best] > 0))
    return OrdinalModel(dict(zip(column, weights.tolist(), strict=True)), thresholds.tolist())


def severity(text: Column, model: OrdinalModel) -> Column:
    """``expected_severity`` (0 to the highest grade), ``grade`` (exceeded thresholds) and ``toxic`` of a text.

    A text is toxic if a grade over 0 is likelier than not.  Null and empty texts have no features.
    """

    @F.pandas_udf("expected_severity double, grade int, toxic boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        above = [model.above(x) for x in texts]
        return pd.DataFrame({"expected_severity": [math.fsum(x) for x in above], "grade": [sum(p > 0.5 for p in x) for x in above], "toxic": [x[0] > 0.5 for x in above]})

    return of(text)


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Fit on a bounded sample of labelled documents, with about as many toxic texts as others if there are enough."""
    sample = labelled_texts(docs, labels, "toxic")
    return fit(sample["text"].tolist(), sample["label"].tolist())


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the documents that the model finds toxic; the others keep all columns."""
    return docs.filter(~severity(F.col("text"), fit_on_labels(docs, labels))["toxic"])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity, grade and verdict for every document, by a model fitted on the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", severity(F.col("text"), model).alias("found")).select("doc_id", "found.*")
