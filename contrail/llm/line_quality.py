"""Document quality from a conditional random field over lines.

Every line is good or bad.  A linear chain ties each line to the next, and each line's features
include its neighbours', so a doubtful line among junk counts as junk.  Forward and backward passes
give each line's probability of being bad; weighted by length, these make the document's score.

Labels exist for documents only.  A first classifier, trained as if every line had its document's
label, tells which lines of bad documents are to blame; the field learns from these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.labelled import SAMPLE_PER_LABEL, fit_logistic, predict, sample, sigmoid

# Kinds of bytes whose share of a line is a feature.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*|=<>{}^~@\\/_!", b" \t\r")
OWN_FEATURES = len(KINDS) + 3


@dataclass
class Lines:
    x: np.ndarray  # a row of features for each line
    size: np.ndarray  # bytes
    count: np.ndarray  # lines of each document


def read_lines(texts: list[str]) -> Lines:
    """Every document has one line at least, which may be empty."""
    data = np.frombuffer("\n".join([*texts, ""]).encode("utf-8", "replace"), dtype=np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)
    count = np.array([t.count("\n") + 1 for t in texts], dtype=np.int64)
    size = ends - starts
    if not len(texts):
        return Lines(np.zeros((0, 3 * OWN_FEATURES)), size, count)
    shares = []
    for kind in KINDS:
        known = np.zeros(256, dtype=np.uint8)
        known[list(kind)] = 1
        shares.append(np.add.reduceat(known[data], starts, dtype=np.int64) / np.maximum(size, 1))
    repeats = []
    for text in texts:
        for line in text.split("\n"):
            words = line.split()
            repeats.append(sum(map(eq, words, words[1:])) / max(len(words), 1))
    upper, digits, signs, blanks = shares
    own = np.column_stack([
        np.minimum(4 * upper, 1), np.minimum(4 * digits, 1), np.minimum(10 * signs, 1), np.minimum(4 * blanks, 1),
        np.minimum(4 * np.array(repeats), 1), np.minimum(np.log1p(size) / 6, 1), signs > 0])
    first = np.concatenate([[0], np.cumsum(count)[:-1]])
    last = np.cumsum(count) - 1
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[last] = 0, 0
    return Lines(np.column_stack([own, before, after]), size, count)


def marginals(lines: Lines, emit: np.ndarray, tie: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being bad, and the expected number of good/bad neighbours (2 x 2).

    ``emit`` is a line's log-odds of being bad by itself, ``tie`` the log weight of each pair of
    neighbouring labels.  All documents' chains advance together, longest first.
    """
    order = np.argsort(-lines.count, kind="stable")
    count = lines.count[order]
    first = (np.cumsum(lines.count) - lines.count)[order]
    weight = np.exp(tie)
    own = np.column_stack([1 - sigmoid(emit), sigmoid(emit)])
    ahead, back = own.copy(), np.ones_like(own)
    longest = int(count[0]) if len(count) else 0
    live = [int(np.searchsorted(-count, -t, side="left")) for t in range(longest + 1)]  # chains of over t lines
    for t in range(1, longest):
        at = first[:live[t]] + t
        step = (ahead[at - 1] @ weight) * own[at]
        ahead[at] = step / step.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = first[:live[t]] + t
        later = own[at] * back[at]
        step = later @ weight.T
        both = ahead[at - 1][:, :, None] * weight * later[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back[at - 1] = step / step.sum(axis=1, keepdims=True)
    p = ahead * back
    return p[:, 1] / p.sum(axis=1), pairs


def fit_field(lines: Lines, bad: np.ndarray, steps: int = 150, rate: float = 0.15) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights (a constant last) and neighbour weights that make the labels likeliest."""
    x = np.column_stack([lines.x, np.ones(len(lines.x))])
    inner = np.ones(len(x), dtype=bool)
    inner[np.cumsum(lines.count) - 1] = False  # the last line has no next
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (bad[at].astype(int), bad[at + 1].astype(int)), 1)
    w = np.zeros(x.shape[1] + 4)
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        p, pairs = marginals(lines, x @ w[:-4], w[-4:].reshape(2, 2))
        slope = np.concatenate([x.T @ (bad - p), (seen - pairs).ravel()]) / len(x) - 1e-4 * w
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        w += rate * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-8)
    return w[:-4], w[-4:].reshape(2, 2)


@dataclass
class Model:
    lines: np.ndarray
    neighbours: np.ndarray
    document: np.ndarray

    def features(self, texts: list[str]) -> np.ndarray:
        """Per document: the share of its bytes in bad lines, and their number on a log scale."""
        lines = read_lines(texts)
        if not len(texts):
            return np.zeros((0, 2))
        p, _ = marginals(lines, lines.x @ self.lines[:-1] + self.lines[-1], self.neighbours)
        first = np.cumsum(lines.count) - lines.count
        bad = np.add.reduceat(p * lines.size, first)
        return np.column_stack([bad / np.maximum(np.add.reduceat(lines.size, first), 1), np.log1p(bad) / 4])


def fit(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL, id_column: str = "doc_id",
        text_column: str = "text") -> Model:
    """Learn from at most ``per_label`` good and as many bad documents of ``labels`` (id, quality)."""
    texts, quality = sample(docs, labels, "quality", per_label, id_column, text_column)
    if not 0 < quality.sum() < len(quality):
        # Nothing to learn from: every document is as good as the labels say, or good.
        sure = 4.0 if not len(quality) or quality[0] else -4.0
        return Model(np.zeros(3 * OWN_FEATURES + 1), np.zeros((2, 2)), np.array([0.0, 0.0, sure]))
    lines = read_lines(texts)
    of_bad = np.repeat(1 - quality, lines.count)
    own = lines.x[:, :OWN_FEATURES]
    blame = predict(own, fit_logistic(own, of_bad))
    first = np.cumsum(lines.count) - lines.count
    worst = np.repeat(np.maximum.reduceat(blame, first), lines.count)
    bad = of_bad * (blame >= np.minimum(0.5, worst))
    model = Model(*fit_field(lines, bad), np.zeros(3))
    model.document = fit_logistic(model.features(texts), quality)
    return model


def score(text: Column | str, model: Model) -> Column:
    """A score of 0 to 1 for each text; higher: more likely of good quality.

    A null or empty text is one empty line.
    """

    @F.arrow_udf("double")
    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [batch.slice(at, 500).to_pylist() for at in range(0, len(batch), 500)]  # bounds the memory
            yield pa.array(np.concatenate([np.zeros(0), *[
                predict(model.features([t or "" for t in part]), model.document) for part in parts]]))

    return scores(text)
