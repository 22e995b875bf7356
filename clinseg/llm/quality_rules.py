"""Document quality: fixed rules on text statistics, then boosted trees with monotonic constraints."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinseg.llm.samples import labelled_texts
from clinseg.sources.tables import read_table

LEAST_WORDS = 50
#: Percentage of a text's words that may stand in repeated three-word windows.
MOST_REPEATED = 50
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: What the trees see, and how a larger value may move the probability of good quality: down, or either way.
FEATURES = {
    "words": 0,
    "chars_per_word": 0,
    "symbols_per_word": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
    "upper_case_share": -1,
    "exclamations_per_word": -1,
    "digit_share": 0,
    "distinct_word_share": 0,
    "words_per_line": 0,
}
TREES, DEPTH, BINS = 60, 3, 32


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The ``COUNTS`` and the ``FEATURES`` of a whole text; a null text has no words.

    Words are runs without ASCII white space.  A repeated line has a word and equals an earlier line.  Repeated words
    stand in a three-word window that the text has twice or more, its first occurrence included.
    """
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    repeated = 0
    if n > 3:
        hashes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
        windows = hashes[:-2] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[2:] * np.uint64(0x165667B19E3779F9)
        order = np.argsort(windows)
        ordered = windows[order]
        equal = ordered[1:] == ordered[:-1]
        if equal.any():
            twice = np.zeros(n, dtype=bool)
            found = order[np.append(equal, False) | np.insert(equal, 0, False)]
            for shift in range(3):
                twice[found + shift] = True
            repeated = int(twice.sum())
    lines = Counter(data.split(b"\n"))
    dup_lines = sum(count - 1 for line, count in lines.items() if count > 1 and line.split())
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    word_chars = len(text) - sum(map(text.count, " \t\n\x0b\x0c\r"))
    upper, lower = (len(data) - len(data.translate(None, x)) for x in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))
    digits = len(data) - len(data.translate(None, b"0123456789"))
    some = max(1, n)
    features = [
        n, word_chars / some, symbols / some, dup_lines / lines.total(), repeated / some, upper / max(1, upper + lower),
        data.count(b"!") / some, digits / max(1, word_chars), len(set(words)) / some, n / lines.total(),
    ]
    return [n, word_chars, symbols, dup_lines, repeated], features


@dataclass
class Trees:
    """Complete binary trees as arrays: a row for each tree, its inner nodes level by level, then its leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float = 0.0

    def score(self, features: np.ndarray) -> np.ndarray:
        """Log odds of good quality for each row, over all trees at once."""
        rows, trees = np.arange(len(features))[:, None], np.arange(len(self.leaf))
        node = np.zeros((len(features), len(self.leaf)), dtype=np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (features[rows, self.feature[trees, node]] > self.threshold[trees, node])
        return self.start + self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)


def fit_trees(features: np.ndarray, good: np.ndarray, directions: list[int], rate: float = 0.2, penalty: float = 1.0) -> Trees:
    """Boost trees for the log odds of ``good``, by second-order steps over binned features.

    ``directions`` has -1, 0 or 1 for each feature.  A split on a constrained feature has to order its sides that way,
    and nodes below keep between their side's bound and the middle of the two sides, so that the whole sum of trees
    never moves against the direction.
    """
    odds = np.log((good.sum() + 1) / ((1 - good).sum() + 1))
    inner = 2**DEPTH - 1
    trees = Trees(np.zeros((TREES, inner), dtype=np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)), float(odds))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in features.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, features.T, strict=True)], axis=1)
    score = np.full(len(good), odds)
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = good - chance, chance * (1 - chance)
        node = np.zeros(len(good), dtype=np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for at in range(inner):
            mine, (low, high) = node == at, bounds[at]
            best = (1e-6, None)
            own_slope, own_bend = slope[mine], bend[mine]
            whole = own_slope.sum() ** 2 / (own_bend.sum() + penalty)
            for f, direction in enumerate(directions):
                left_slope = np.cumsum(np.bincount(binned[mine, f], own_slope, len(edges[f]) + 1))[:-1]
                left_bend = np.cumsum(np.bincount(binned[mine, f], own_bend, len(edges[f]) + 1))[:-1]
                right_slope, right_bend = own_slope.sum() - left_slope, own_bend.sum() - left_bend
                left, right = (np.clip(s / (b + penalty), low, high) for s, b in ((left_slope, left_bend), (right_slope, right_bend)))
                gain = left_slope**2 / (left_bend + penalty) + right_slope**2 / (right_bend + penalty) - whole
                gain[(right - left) * direction < 0] = 0
                if len(gain) and gain.max() > best[0]:
                    cut = int(gain.argmax())
                    best = (gain[cut], (f, cut, left[cut], right[cut]))
            sides = [(low, high), (low, high)]
            if best[1]:
                f, cut, left, right = best[1]
                trees.feature[tree, at], trees.threshold[tree, at] = f, edges[f][cut]
                middle = (left + right) / 2
                if directions[f]:
                    sides = [(low, middle), (middle, high)] if directions[f] > 0 else [(middle, high), (low, middle)]
                node[mine] = 2 * at + 1 + (binned[mine, f] > cut)
            else:
                node[mine] = 2 * at + 1
            bounds[2 * at + 1], bounds[2 * at + 2] = sides
        for leaf in range(inner + 1):
            mine = node == inner + leaf
            trees.leaf[tree, leaf] = rate * np.clip(slope[mine].sum() / (bend[mine].sum() + penalty), *bounds[inner + leaf])
        score = score + trees.leaf[tree, node - inner]
    return trees


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Trees | None:
    """Fit on a bounded sample of labelled documents; None if it lacks good or bad ones."""
    sample = labelled_texts(docs, labels, "quality")
    if sample["label"].nunique() < 2:
        return None
    return fit_trees(np.array([text_statistics(x)[1] for x in sample["text"]]), sample["label"].to_numpy(dtype=float), list(FEATURES.values()))


def quality(text: Column, trees: Trees | None) -> Column:
    """The ``COUNTS`` of a text, ``base_failed``, ``score`` (probability of good quality) and ``kept``.

    A text fails the base rules with fewer than ``LEAST_WORDS`` words or too many repeated ones.  Others are kept if
    good quality is likelier than not; without trees all of them are.
    """

    @F.pandas_udf(", ".join(f"{x} long" for x in COUNTS) + ", base_failed boolean, score double, kept boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        found = [text_statistics(x) for x in texts]
        out = pd.DataFrame([x[0] for x in found], columns=list(COUNTS), dtype="int64")
        out["base_failed"] = (out["n_words"] < LEAST_WORDS) | (100 * out["n_repeat_words"] > MOST_REPEATED * out["n_words"])
        features = np.array([x[1] for x in found]).reshape(-1, len(FEATURES))
        out["score"] = 1 / (1 + np.exp(-trees.score(features))) if trees else 1.0
        out["kept"] = ~out["base_failed"] & (out["score"] >= 0.5)
        return out

    return of(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict for every document, with trees fitted on the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    trees = fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", quality(F.col("text"), trees).alias("found")).select("doc_id", "found.*")
