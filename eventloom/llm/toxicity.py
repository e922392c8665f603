"""Toxicity by non-negative positive-unlabelled learning.

Only confirmed toxic documents are labels; the rest of the corpus is unlabelled and may be toxic
as well. With the share of toxic documents (the class prior) known, the risk on clean documents
can be estimated from the unlabelled ones less the toxic ones' part. That estimate must not fall
below zero; where it would, the step is taken back instead.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.features import collected, feature_rows, sampled, scored, stems

FIT_ROWS = 4000    # toxic documents, and as many unlabelled ones, that a model is fitted on at most
HASHES = 1 << 31   # far more than there are words, so that no word shares a weight
STEPS = 400
RATE = 0.05
PURE = 0.3         # estimated share of toxic texts among those with a word, at least
PER = 1000         # features to which the counts of a text are scaled, so that its length tells nothing
SIGNIFICANT = 4.0  # standard errors by which a word must be more frequent among toxic texts


def _distinct(labels: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The labels, with -1 for texts whose words occurred in the same order of first use before."""
    seen, out = set(), labels.astype(np.int64)
    for row, (label, start, end) in enumerate(zip(labels.tolist(), starts.tolist(), starts[1:].tolist())):
        key = label, ids[start:end].tobytes()
        if key in seen:
            out[row] = -1
        seen.add(key)
    return out


def _telling(labels: np.ndarray, of: np.ndarray, column: np.ndarray, prior: float) -> np.ndarray:
    """Columns that occur in significantly more of the toxic texts than of the unlabelled ones."""
    toxic, rest = max(1, int((labels == 1).sum())), max(1, int((labels == 0).sum()))
    in_toxic, in_all = np.bincount(column[labels[of] == 1], minlength=column.max(initial=0) + 1), np.bincount(column)
    # By likelihood ratio, which also holds for words that few texts have.
    chance, in_rest = toxic / (toxic + rest), in_all - in_toxic
    ratio = 2 * (in_toxic * np.log(np.maximum(in_toxic, 1) / np.maximum(in_all, 1) / chance)
                 + in_rest * np.log(np.maximum(in_rest, 1) / np.maximum(in_all, 1) / (1 - chance)))
    a, b = in_toxic / toxic, in_rest / rest
    return np.flatnonzero((a > b) & (ratio > SIGNIFICANT ** 2) & (prior * a > PURE * b))


def fit(labels: np.ndarray, starts: np.ndarray, ids: np.ndarray, shares: np.ndarray, prior: float) -> tuple[dict[int, float], float]:
    """Weights of the telling words and bias, from rows labelled 1 (toxic) or 0 (unlabelled)."""
    bias = float(np.log(prior / (1 - prior)))
    if not len(ids):
        return {}, bias
    of = np.repeat(np.arange(len(labels)), np.diff(starts))
    words, word = np.unique(ids, return_inverse=True)
    once = _distinct(labels, starts, ids)  # copies of one text do not make its words telling
    own = once[of] >= 0
    telling = _telling(once, of[own], word[own], prior)
    if not len(telling):
        return {}, bias
    column = np.full(len(words), -1)
    column[telling] = np.arange(len(telling))
    used = column[word] >= 0
    texts = np.zeros((len(labels), len(telling) + 1))  # the last column is the bias
    texts[of[used], column[word[used]]] = PER * shares[used]
    texts[:, -1] = 1
    toxic, rest = texts[labels == 1], texts[labels == 0]
    model = np.append(np.zeros(len(telling)), bias)
    speed, square = np.zeros(len(model)), np.zeros(len(model))
    for step in range(1, STEPS + 1):
        p, u = (1 / (1 + np.exp(-np.clip(x @ model, -30, 30))) for x in (toxic, rest))
        # Sigmoid loss: 1 - chance for a toxic text, chance for a clean one.
        clean_risk = u.mean() - prior * p.mean()
        up, clean_slope = prior * (p * (1 - p)) @ toxic / len(p), (u * (1 - u)) @ rest / len(u)
        slope = clean_slope - 2 * up if clean_risk >= 0 else up - clean_slope
        speed, square = 0.9 * speed + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        model -= RATE * speed / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return dict(zip(words[telling].tolist(), (PER * model[:-1]).tolist())), float(model[-1])


def toxicity_scores(docs: DataFrame, toxic: DataFrame, unlabelled: DataFrame, prior: float, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``doc_id, score`` for every document: the estimated probability that it is toxic.

    ``toxic`` and ``unlabelled`` have ``doc_id, text``; at most ``fit_rows`` of each, chosen by
    hash of ``doc_id``, fit the model by their whole texts. ``prior`` is the share of toxic
    documents. Words count by their share of a text, so that length alone changes no score. Null and empty texts get the score of the model's bias; without toxic rows every score is the prior.
    """
    def sample(rows: DataFrame, label: int) -> DataFrame:
        texts = sampled(rows, fit_rows).select("text", F.lit(label).alias("label"))
        return feature_rows(texts, features).limit(fit_rows)  # ids may repeat

    features = stems(HASHES)
    weights, bias = fit(*collected(sample(toxic, 1).union(sample(unlabelled, 0))), min(max(prior, 1e-3), 0.999))
    return scored(docs, features, weights, bias)
