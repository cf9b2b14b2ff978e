"""A quality classifier: naive Bayes features for a linear support vector machine.

A text is described by which character trigrams it has, and whether it repeats
words in a row.  Each indicator is scaled by how much more often good texts
have it than bad ones (the log-count ratio), the rows have length one, and a
linear hinge-loss model is fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seqgrid.llm.linear import labelled_sample, logistic, probability, train_svm
from seqgrid.llm.text import Texts, blocks

FEATURES = 1 << 18
SAMPLE = 6000
THRESHOLD = 0.3


def indicators(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text; an empty text has none."""
    texts = Texts(column)
    data = np.concatenate([texts.data, np.zeros(2, np.uint8)]).astype(np.uint32)
    second, third = data[1:-1].copy(), data[2:].copy()
    # A text ends in zeros, not in the next one.
    last = texts.offsets[1:][np.diff(texts.offsets) > 0] - 1
    second[last], third[last], third[np.maximum(last - 1, 0)] = 0, 0, 0
    trigram = data[:-2] << 16 | second << 8 | third
    feature = ((trigram * np.uint32(0x9E3779B1)) >> np.uint32(14)).astype(np.int64)
    doc, start, end = texts.words
    word = texts.hashes(start, end)
    # The last byte of a word starts no useful trigram; after a repeated word, it carries the repetition instead.
    same = np.zeros(len(word), bool)
    same[1:] = (word[1:] == word[:-1]) & (doc[1:] == doc[:-1])
    thrice = same.copy()
    thrice[1:] &= same[:-1]
    feature[end[same] - 1], feature[end[thrice] - 1] = 0, 1
    last = np.empty(FEATURES, np.int64)
    for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
        ids, at = feature[a:b], np.arange(b - a)
        last[ids] = at
        yield ids[last[ids] == at]


@dataclass(frozen=True)
class Model:
    """Feature weights before row scaling, squared feature sizes, and the calibration of margins."""

    weights: np.ndarray
    squares: np.ndarray
    slope: float
    constant: float

    def margins(self, column: pa.Array) -> np.ndarray:
        out = [self.weights[i].sum() / max(np.sqrt(self.squares[i].sum()), 1e-6) for i in indicators(column)]
        return np.array(out, float)

    def scores(self, column: pa.Array) -> np.ndarray:
        return probability(self.slope * self.margins(column) + self.constant)


def _fit(rows: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = [np.bincount(np.concatenate([np.zeros(0, np.int64), *(r for r, y in zip(rows, labels) if y == k)]),
                          minlength=FEATURES) + 1.0 for k in (0, 1)]
    ratio = np.log(counts[1] / (labels.sum() + 2)) - np.log(counts[0] / (len(labels) - labels.sum() + 2))
    scaled = [(r, ratio[r] / max(np.linalg.norm(ratio[r]), 1e-6)) for r in rows]
    weights = train_svm(scaled, 2 * labels - 1, FEATURES, np.full(len(rows), 10.0))
    return weights * ratio, ratio ** 2


def fit(rows: list[np.ndarray], labels: np.ndarray, good_share: float) -> Model:
    """Fit on rows of features; margins are calibrated on the half that a model has not seen.

    ``good_share`` is the share of label 1 among all labelled documents, which
    corrects for a sample with other shares.
    """
    if len(set(labels.tolist())) < 2:
        constant = 30.0 if len(labels) and labels[0] else -30.0 if len(labels) else 0.0
        return Model(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, constant)
    margins = np.zeros(len(rows))
    for fold in (0, 1):
        seen = [i for i in range(len(rows)) if i % 2 != fold]
        weights, squares = _fit([rows[i] for i in seen], labels[seen])
        for i in range(fold, len(rows), 2):
            margins[i] = weights[rows[i]].sum() / max(np.sqrt(squares[rows[i]].sum()), 1e-6)
    slope, constant = logistic(margins[:, None], labels)
    share = min(max(good_share, 1e-3), 1 - 1e-3)
    shift = np.log(share / (1 - share)) - np.log(labels.mean() / (1 - labels.mean()))
    return Model(*_fit(rows, labels), float(slope), float(constant + shift))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = SAMPLE) -> Model:
    """Fit on at most ``most`` labelled documents; only their feature numbers reach the driver."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows = [r.astype(np.int32) for r in indicators(block.column("text"))]
            yield pa.RecordBatch.from_arrays([block.column("label"), pa.array(rows, pa.list_(pa.int32()))], names=["label", "features"])

    sample = labelled_sample(docs, labels, label, most)
    table = sample.mapInArrow(run, "label int, features array<int>").toArrow()
    counts = {r[label]: r["count"] for r in labels.where(f"{label} IN (0, 1)").groupBy(label).count().collect()}
    rows = [r.values.to_numpy() for r in table.column("features")]
    # Rows come in any order; this one is the same on every run.
    order = sorted(range(len(rows)), key=lambda i: (len(rows[i]), rows[i].tobytes()))
    given = table.column("label").to_numpy().astype(float)[order]
    return fit([rows[i] for i in order], given, counts.get(1, 0) / max(1, sum(counts.values())))


def score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Id, ``score`` (0 to 1) and ``predicted`` of every document.

    Works for any model with a ``scores`` method.  NULL and empty texts get the
    score of a text without features; repeated rows are scored alike.
    """
    kind = dict(docs.dtypes)[doc_id]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            scores = model.scores(block.column("text"))
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                names=["id", "score", "predicted"])

    return (docs.selectExpr(f"`{doc_id}` AS id", f"`{text}` AS text")
            .mapInArrow(run, f"id {kind}, score double, predicted int").withColumnRenamed("id", doc_id))
