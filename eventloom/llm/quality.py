"""Document quality by supervised subword embeddings.

Words and their character 3-grams are hashed to learned vectors; a document is the mean of its
vectors, and a softmax over two classes reads it. Numpy fits vectors and output together by
stochastic gradient descent. As the mean is linear, a fitted model is one number per feature.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from eventloom.llm.features import collected, feature_rows, sampled, scored, subwords

FIT_ROWS = 2000   # labelled documents that a model is fitted on, at most
BUCKETS = 1 << 16
SIZE = 8          # numbers of a vector
EPOCHS = 8
BATCH = 32
RATE = 2.0


def fit(labels: np.ndarray, starts: np.ndarray, ids: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, float]:
    """Weight per feature and bias of the better class over the worse one, in log-odds."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
    output, bias = rng.normal(0, 0.1, (SIZE, 2)), np.zeros(2)
    rows = np.flatnonzero(np.diff(starts) > 0)
    truth = np.eye(2)[labels]
    for epoch in range(EPOCHS):
        rng.shuffle(rows)
        rate = RATE * (1 - epoch / EPOCHS)
        for at in range(0, len(rows), BATCH):
            own = rows[at:at + BATCH]
            place = np.concatenate([np.arange(starts[r], starts[r + 1]) for r in own])
            sizes = np.diff(starts)[own]
            f, share = ids[place], shares[place][:, None]
            docs = np.add.reduceat(vectors[f] * share, np.cumsum(sizes) - sizes)
            logits = docs @ output + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            miss = (chance / chance.sum(axis=1, keepdims=True) - truth[own]) / len(own)
            back = (miss @ output.T).astype(np.float32)
            output -= rate * docs.T @ miss
            bias -= rate * miss.sum(axis=0)
            # Vectors are shared by few documents of a batch, so they take the larger step.
            np.subtract.at(vectors, f, rate * len(own) * share * np.repeat(back, sizes, axis=0))
    weights = vectors @ output
    return weights[:, 1] - weights[:, 0], float(bias[1] - bias[0])


def quality_scores(docs: DataFrame, labelled: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``doc_id, score`` for every document: the probability that its label is 1.

    ``labelled`` has ``doc_id, text, label`` (0 or 1); at most ``fit_rows`` of its rows, chosen by
    hash of ``doc_id``, fit the model, each by its whole text. Other columns are ignored. Null
    and empty texts get the score of the model's bias; without labelled rows every score is 0.5.
    """
    sample = sampled(labelled.where("label in (0, 1)"), fit_rows)
    features = subwords(BUCKETS)
    labels, starts, ids, shares = collected(feature_rows(sample, features).limit(fit_rows))  # ids may repeat
    weights, bias = fit(labels, starts, ids, shares) if len(labels) else (np.zeros(BUCKETS), 0.0)
    return scored(docs, features, weights.tolist(), bias)
