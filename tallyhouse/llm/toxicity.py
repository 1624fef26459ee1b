"""Severity of toxic language by cumulative-link ordinal regression.

A text is a sparse vector of how densely it uses certain words and word
beginnings. One weight vector serves all grades; ordered thresholds cut its score
into them: P(grade > k) = sigmoid(score - threshold_k). Fitted on a bounded sample
of labelled texts, the model is a few thousand numbers and scores rows where
they are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths of the word beginnings that count as features besides whole words.
PREFIXES = (4, 5, 6, 7, 8)
EDGES = re.compile(r"^[\W\d_]+|[\W\d_]+$")
#: Texts are scored over all their words; the fitting sample leaves out longer ones.
FIT_CHARS = 50_000


def terms(word: str) -> list[str]:
    """A word without outer punctuation, and its beginnings marked with a star."""
    word = EDGES.sub("", word)
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) > n)] if word else []


@dataclass
class OrdinalModel:
    """Weights by term, and thresholds between grades in ascending order."""

    weights: dict[str, float]
    thresholds: np.ndarray
    known: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def score(self, text: str | None) -> float:
        found, n = self.counts(text)
        return sum(self.weights[t] * density(c, n) for t, c in found.items())

    def counts(self, text: str | None) -> tuple[Counter, int]:
        """How often the model's terms occur, and the number of words."""
        words = (text or "").lower().split()
        known = self.known
        for word in set(words).difference(known):
            known[word] = tuple(t for t in terms(word) if t in self.weights)
        hits = filter(None, map(known.__getitem__, words))
        return Counter(t for some in hits for t in some), len(words)

    def exceed(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) per row, one column for each threshold k."""
        return sigmoid(scores[:, None] - self.thresholds[None, :])


def density(count: int, n_words: int) -> float:
    return float(np.log1p(200 * count / n_words))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def telling_terms(texts: list[str], toxic: np.ndarray, most: int = 3000, least_rows: int = 4) -> list[str]:
    """Terms whose share of toxic texts differs most from that of the others, in standard errors."""
    found = [Counter(), Counter()]
    for text, t in zip(texts, toxic):
        found[int(t)].update({x for w in set(text.lower().split()) for x in terms(w)})
    n0, n1 = max(1, int((~toxic).sum())), max(1, int(toxic.sum()))
    scored = []
    for term, k1 in found[1].items():
        k0 = found[0][term]
        if k0 + k1 >= least_rows:
            p = (k0 + k1 + 1) / (n0 + n1 + 2)
            scored.append((-abs(k1 / n1 - k0 / n0) / np.sqrt(p * (1 - p) * (1 / n0 + 1 / n1)), term))
    return [t for z, t in sorted(scored)[:most] if z < -4]


def fit(texts: list[str], grades: np.ndarray, rounds: int = 400, penalty: float = 1e-4) -> OrdinalModel:
    """Fit weights and thresholds to grades 0, 1, 2, ... by gradient descent.

    Without texts, or with one grade only, the model calls everything grade 0.
    """
    grades = np.asarray(grades, int)
    levels = int(grades.max(initial=0))
    chosen = telling_terms(texts, grades > 0) if levels and (grades == 0).any() else []
    if not chosen:
        return OrdinalModel({}, np.full(max(levels, 1), 40.0))
    model = OrdinalModel(dict.fromkeys(chosen, 0.0), np.linspace(1, 3, levels))
    column = {t: j for j, t in enumerate(chosen)}
    rows, cols, values = [], [], []
    for i, text in enumerate(texts):
        found, n = model.counts(text)
        rows += [i] * len(found)
        cols += [column[t] for t in found]
        values += [density(c, n) for c in found.values()]
    rows, cols, values = np.array(rows, int), np.array(cols, int), np.array(values)
    above = grades[:, None] > np.arange(levels)[None, :]
    # The first threshold and the logs of the steps between them, so that they stay in order.
    parameters = np.concatenate([np.zeros(len(chosen)), [1.0], np.zeros(levels - 1)])
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, rounds + 1):
        weights, first, gaps = np.split(parameters, [len(chosen), len(chosen) + 1])
        thresholds = np.cumsum(np.concatenate([first, np.exp(gaps)]))
        score = np.bincount(rows, weights[cols] * values, len(texts))
        # Likelihood of the observed grade: P(> grade - 1) - P(> grade)
        p = sigmoid(score[:, None] - thresholds[None, :])
        padded = np.column_stack([np.ones(len(p)), p, np.zeros(len(p))])
        slope = padded * (1 - padded)
        at = np.arange(len(p))
        likely = np.maximum(padded[at, grades] - padded[at, grades + 1], 1e-9)
        d_score = (slope[at, grades + 1] - slope[at, grades]) / likely / len(p)
        d_threshold = np.zeros((len(p), levels + 2))
        d_threshold[at, grades] += slope[at, grades] / likely
        d_threshold[at, grades + 1] -= slope[at, grades + 1] / likely
        by_threshold = d_threshold[:, 1:-1].sum(0) / len(p)
        tails = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate(
            [np.bincount(cols, d_score[rows] * values, len(chosen)) + penalty * weights, tails[:1], tails[1:] * np.exp(gaps)]
        )
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        parameters = parameters - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights, first, gaps = np.split(parameters, [len(chosen), len(chosen) + 1])
    return OrdinalModel(dict(zip(chosen, weights.tolist())), np.cumsum(np.concatenate([first, np.exp(gaps)])))


def severity_grades(texts: list[str], toxic: np.ndarray, levels: int = 3) -> np.ndarray:
    """Grades for texts labelled only toxic or not: 0 for those that are not, and equal
    parts of the others from 1 up, by how densely they use words typical of toxic texts."""
    toxic = np.asarray(toxic, bool)
    typical = telling_terms(texts, toxic, most=50)
    probe = OrdinalModel(dict.fromkeys(typical, 1.0), np.zeros(1))
    scores = np.array([probe.score(t) for t in texts])
    cuts = np.quantile(scores[toxic], np.arange(1, levels) / levels) if toxic.any() else []
    return np.where(toxic, 1 + np.searchsorted(cuts, scores, "left"), 0)


def fit_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> OrdinalModel:
    """Fit to at most ``max_rows`` labelled texts, those with the least hash of doc_id.

    ``labels`` holds doc_id and toxic (0 or 1); rows without either are left out.
    """
    usable = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = usable.dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.where(F.length("text") <= FIT_CHARS)
    rows = sorted(texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text").collect())
    sample = [r.text for r in rows]
    return fit(sample, severity_grades(sample, np.array([r.toxic > 0 for r in rows], bool)))


def graded(text: Column, model: OrdinalModel, max_words: int = 1_000_000) -> Column:
    """A text's expected ``severity``, most likely ``grade``, and whether it is ``toxic``, as a struct.

    ``toxic`` means that some severity is likelier than none. A missing or empty
    text scores nothing.
    """
    weights, thresholds = model.weights, model.thresholds

    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = OrdinalModel(weights, thresholds)
        for texts in batches:
            if len(own.known) > max_words:
                own.known.clear()
            above = own.exceed(np.array([own.score(t) for t in texts]))
            padded = np.column_stack([np.ones(len(above)), above, np.zeros(len(above))])
            grades = (padded[:, :-1] - padded[:, 1:]).argmax(1)
            yield pd.DataFrame({"severity": above.sum(1), "grade": grades.astype("int32"), "toxic": above[:, 0] >= 0.5})

    # Annotations are read when the function is registered, as objects rather than names.
    grade.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(grade, "severity double, grade int, toxic boolean")(text.cast("string"))


def grade_documents(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """doc_id, severity, grade and toxic for every row of ``docs`` (doc_id, text), repeated rows each."""
    return docs.select("doc_id", graded(F.col("text"), model).alias("graded")).select("doc_id", "graded.*")


def without_toxic(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """The rows of ``docs`` whose text is not toxic, with all their columns."""
    return docs.where(~graded(F.col("text"), model)["toxic"])
