"""A toxicity classifier on a subsequence string kernel with Nystroem landmarks.

Two words are alike when they share sequences of four letters, also with gaps:
a letter in between costs a factor, so inserted characters do not hide an
insult.  The start of a word counts as a letter.  Characters other than letters
are left out, and single letters in a row are read as one word.

The machine learns from labelled sentences.  A toxic text is mostly made of
harmless ones, so each gives the sentences whose words speak most clearly for
toxic texts, and clean texts give any of theirs.  A sentence is the sum of its
words.  Nystroem's method maps it to its similarities with landmarks, which are
words of those sentences, and a linear support vector machine separates the two
kinds.  As every map is linear in the sequences, the trained machine folds into
one weight per sequence, so scoring a word needs no landmark.  A text's score
depends on its most toxic words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqgrid.llm.linear import labelled_sample, logistic, probability, train_svm
from seqgrid.llm.text import Texts, blocks
from seqgrid.plans.output import stored

SAMPLE = 8000
SENTENCES = 12000  # of either kind, at most
LANDMARKS = 1200
PIECE = 32  # words; longer sentences count as several
PART = 5
# Log-likelihood ratios of a part: from CLEAR on, all sentences with it are toxic; below FAINT, none.
CLEAR, FAINT = 12.0, 5.0
COST = 10.0
CHUNK = 1000
SURE = 0.4
LETTERS, LENGTH, GAPS, DECAY = 48, 4, 2, 0.5
START = LETTERS - 1
_STEPS = [(0, *c) for c in combinations(range(1, LENGTH + GAPS), LENGTH - 1)]


def _letter_codes() -> np.ndarray:
    """Classes of the first 65,536 code points: 1 to 26 for a-z in either case, other letters spread over the rest, 0 for no letter."""
    codes = np.zeros(0x10000, np.uint8)
    for point in range(0x10000):
        c = chr(point)
        if c.isalpha():
            low = ord(c.lower()[0])
            codes[point] = low - 96 if low < 128 else 27 + low % (START - 27)
    return codes


_CODES = _letter_codes()


def letters_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of a block as letter codes end to end, their sizes; the text and the number of each word."""
    texts = Texts(column)
    doc, start, end = texts.words
    size = end - start
    one = size == 1
    joined = np.zeros(len(doc), bool)
    joined[1:] = one[1:] & one[:-1] & (doc[1:] == doc[:-1])
    head = np.flatnonzero(~joined)
    doc, start, end = doc[head], start[head], end[np.append(head[1:], len(end))[:len(head)] - 1]
    _, first, which = np.unique(texts.hashes(start, end), return_index=True, return_inverse=True)
    start, size = start[first], (end - start)[first]
    word = np.repeat(np.arange(len(first)), size)
    raw = texts.data[np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)].astype(np.int32)
    raw = np.concatenate([raw, np.zeros(2, np.int32)])
    b0, b1, b2 = raw[:-2], raw[1:-1], raw[2:]
    point = np.where(b0 < 0x80, b0, np.where(b0 < 0xC0, 0, np.where(
        b0 < 0xE0, (b0 & 31) << 6 | b1 & 63, np.where(b0 < 0xF0, (b0 & 15) << 12 | (b1 & 63) << 6 | b2 & 63, 0))))
    codes = _CODES[point]
    kept = codes > 0
    codes, size = codes[kept], np.bincount(word[kept], minlength=len(first))
    return np.insert(codes, np.cumsum(size) - size, START), size + 1, doc, which


def sequences(codes: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way to leave gaps: the word, the number of the letter sequence and its factor."""
    word = np.repeat(np.arange(len(sizes)), sizes)
    codes = codes.astype(np.int64)
    for steps in _STEPS:
        n = len(codes) - steps[-1]
        if n <= 0:
            continue
        inside = np.flatnonzero(word[:n] == word[steps[-1]:])
        number = np.zeros(len(inside), np.int64)
        for s in steps:
            number = number * LETTERS + codes[inside + s]
        yield word[inside], number, DECAY ** (steps[-1] - LENGTH + 1)


def scales(sizes: np.ndarray) -> np.ndarray:
    """Words are scaled by the root of their number of places, so that long ones are not alike to everything."""
    return 1 / np.sqrt(np.maximum(sizes - LENGTH + 1, 1))


def word_margins(codes: np.ndarray, sizes: np.ndarray, weights: np.ndarray, constant: float) -> np.ndarray:
    total = np.zeros(len(sizes))
    for word, number, factor in sequences(codes, sizes):
        total += factor * np.bincount(word, weights=weights[number], minlength=len(sizes))
    return total * scales(sizes) + constant


@dataclass(frozen=True)
class Model:
    """A weight per letter sequence, the machine's constant, and the calibration of texts."""

    weights: np.ndarray
    constant: float
    calibration: np.ndarray

    def measures(self, column: pa.Array) -> np.ndarray:
        """Per text: the highest margin of a word, the sum of clearly positive margins, and that sum's share per word."""
        codes, sizes, doc, which = letters_of(column)
        margin = word_margins(codes, sizes, self.weights, self.constant)[which]
        top = np.full(len(column), -1.0)
        np.maximum.at(top, doc, margin)
        total = np.bincount(doc, weights=np.maximum(margin - SURE, 0), minlength=len(column))
        return np.column_stack([np.clip(top, -1, 2), np.log1p(total), np.log1p(100 * total / np.maximum(np.bincount(doc, minlength=len(column)), 20))])

    def scores(self, column: pa.Array) -> np.ndarray:
        return probability(self.measures(column) @ self.calibration[:-1] + self.calibration[-1])


class Landmarks:
    """Landmark words, by letter sequence, and the similarities of sentences with them."""

    def __init__(self, words: list[str]):
        codes, sizes, _, _ = letters_of(pa.array(words))
        parts = list(sequences(codes, sizes))
        word, number = (np.concatenate([np.zeros(0, np.int64), *(p[k] for p in parts)]) for k in (0, 1))
        value = np.concatenate([np.zeros(0), *(np.full(len(p[0]), p[2]) for p in parts)]) * scales(sizes)[word]
        order = np.argsort(number, kind="stable")
        self.n, self.word, self.number, self.value = len(sizes), word[order], number[order], value[order]
        self.own = self.similarities(codes, sizes)

    def similarities(self, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """One row per word of the given letter codes, one column per landmark."""
        out = np.zeros(len(sizes) * self.n)
        for word, number, factor in sequences(codes, sizes):
            first = np.searchsorted(self.number, number)
            times = np.searchsorted(self.number, number, side="right") - first
            at = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
            cell = np.repeat(word, times) * self.n + self.word[at]
            out += np.bincount(cell, weights=factor * self.value[at], minlength=len(out))
        return out.reshape(len(sizes), self.n) * scales(sizes)[:, None]

    def of_sentences(self, sentences: list[str]) -> np.ndarray:
        """Sums of the similarities of each sentence's words."""
        codes, sizes, doc, which = letters_of(pa.array(sentences))
        out = np.zeros((len(sentences), self.n))
        heads = np.flatnonzero(np.append(True, doc[1:] != doc[:-1])[:len(doc)])
        if len(heads):
            out[doc[heads]] = np.add.reduceat(self.similarities(codes, sizes)[which], heads)
        return out

    def folded(self, per_landmark: np.ndarray) -> np.ndarray:
        """A weight per letter sequence that stands for a weight per landmark."""
        return np.bincount(self.number, weights=self.value * per_landmark[self.word], minlength=LETTERS ** LENGTH).astype(np.float32)


def fit_sentences(sentences: list[str], toxic: np.ndarray, landmarks: list[str]) -> tuple[np.ndarray, float]:
    """The folded machine: a weight per letter sequence and a constant."""
    marks = Landmarks(landmarks)
    spread, vectors = np.linalg.eigh(marks.own)
    good = spread > 1e-3 * spread[-1]
    root = vectors[:, good] / np.sqrt(spread[good])
    mapped = np.ones((len(sentences), root.shape[1] + 1), np.float32)
    for a in range(0, len(sentences), CHUNK):
        mapped[a:a + CHUNK, :-1] = marks.of_sentences(sentences[a:a + CHUNK]) @ root
    machine = train_svm([(slice(None), m) for m in mapped], 2.0 * toxic - 1, mapped.shape[1], np.full(len(mapped), COST))
    return marks.folded(root @ machine[:-1]), float(machine[-1])


def split_sentences(sample: DataFrame) -> DataFrame:
    """``half``, ``doc``, ``label`` and ``sentence``, in lower case, of at most ``PIECE`` words each."""
    sentences = sample.select("half", "doc", "label", F.explode(F.split(F.lower("text"), r"[.!?]\s+|\n")).alias("line"))
    pieces = F.regexp_extract_all("line", F.lit(rf"(?:\S++\s*+){{1,{PIECE}}}"), F.lit(0))
    return sentences.select("half", "doc", "label", F.explode(pieces).alias("sentence"))


def training_sentences(sentences: DataFrame, most: int) -> DataFrame:
    """``half``, ``label``, ``sentence`` and ``word`` of at most ``most`` sentences of either kind.

    Words are rated by their parts of five letters, so that the forms of an
    insult count together: a part's ratio tells how much more often the toxic
    texts of its half use it.  Toxic texts give the sentence with their
    clearest word, unless it is faint, and all with a clear one; ``word`` names it.
    """
    # A sentence that many copies share counts once.
    kept = stored(sentences.where(F.col("sentence").rlike(r"\p{L}")).distinct(), "toxicity-sentences")
    words = F.array_distinct(F.filter(F.split("sentence", r"[^\p{L}]+"), lambda w: w != ""))
    starts = lambda w: F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(w) + 2 - PART))
    parts = lambda w: F.transform(starts(w), lambda i: F.substring(F.concat(F.lit("^"), w), i, F.lit(PART)))
    once = (kept.select("half", "label", "sentence").distinct()
            .select("half", "label", F.explode(F.array_distinct(F.flatten(F.transform(words, parts)))).alias("part")))
    cells = [F.count_if(F.col("label") == k).cast("double").alias(side) for side, k in (("toxic", 1), ("clean", 0))]
    totals = once.groupBy("half").agg(*cells).select("half", (F.col("toxic") / (F.col("toxic") + F.col("clean"))).alias("share"))
    term = lambda count, share: F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / ((F.col("toxic") + F.col("clean")) * share))).otherwise(0)
    ratio = term("toxic", F.col("share")) + term("clean", 1 - F.col("share"))
    # Stored, so that Spark knows how few parts are left when it picks the join.
    ratios = stored(once.groupBy("half", "part").agg(*cells).join(F.broadcast(totals), "half").where("toxic > share * (toxic + clean)")
                    .select("half", "part", ratio.alias("ratio")).where(F.col("ratio") >= FAINT), "toxicity-parts")
    rated = stored(kept.where("label = 1").select("half", "doc", "sentence", F.explode(words).alias("word"))
                   .select("*", F.explode(parts(F.col("word"))).alias("part")).join(ratios, ["half", "part"])
                   .groupBy("half", "doc", "sentence").agg(F.max(F.struct("ratio", "word")).alias("best")), "toxicity-rated")
    top = rated.groupBy("half", "doc").agg(F.max("best.ratio").alias("top"))
    toxic = (rated.join(top, ["half", "doc"]).where(F.col("best.ratio") >= F.least("top", F.lit(CLEAR)))
             .select("half", F.lit(1).alias("label"), "sentence", F.col("best.word").alias("word")).distinct())
    clean = kept.where("label = 0").select("half", "label", "sentence", F.lit(None).cast("string").alias("word")).distinct()
    draw = F.xxhash64("sentence")
    return toxic.orderBy(draw, "half", "word").limit(most).unionByName(clean.orderBy(draw, "half").limit(most))


def landmark_words(rows: list, most: int) -> list[str]:
    """The words that make sentences toxic, the most usual first, and as many of clean sentences, frequent ones more likely."""
    toxic = [w for w, _ in Counter(sorted(r.word for r in rows if r.label)).most_common(most // 2)]
    clean = dict.fromkeys(r.sentence.split()[len(r.sentence) % len(r.sentence.split())] for r in rows if not r.label)
    return list(dict.fromkeys(toxic + list(clean)))[:most]


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = SAMPLE, landmarks: int = LANDMARKS) -> Model:
    """Fit on at most ``most`` labelled documents, and ``SENTENCES`` sentences of either kind.

    Each half of them is measured by a machine trained on the other half, which
    gives the calibration; the final machine is the mean of both.
    """
    doc = F.xxhash64("text")
    sample = stored(labelled_sample(docs, labels, label, most).select("text", "label", doc.alias("doc"), F.pmod(doc, F.lit(2)).alias("half")),
                    "toxicity-sample")
    rows = sorted(training_sentences(split_sentences(sample), SENTENCES).collect(), key=lambda r: (r.sentence, r.half, r.label, r.word or ""))
    machines = []
    for half in (1, 0):
        given = [r for r in rows if r.half == half]
        toxic = np.array([r.label for r in given], float)
        if not 0 < toxic.sum() < len(toxic):
            return Model(np.zeros(LETTERS ** LENGTH, np.float32), 0.0, np.array([0.0, 0.0, 0.0, -4.0]))
        machines.append(Model(*fit_sentences([r.sentence for r in given], toxic, landmark_words(given, landmarks)), np.zeros(4)))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            half = block.column("half").to_numpy()[:, None]
            rows = np.where(half == 0, machines[0].measures(block.column("text")), machines[1].measures(block.column("text")))
            yield pa.RecordBatch.from_arrays([block.column("label"), *map(pa.array, rows.T)], names=["label", "a", "b", "c"])

    rows = np.array(sample.select("label", "half", "text").mapInArrow(measure, "label int, a double, b double, c double")
                    .orderBy("label", "a", "b", "c").collect()).reshape(-1, 4)
    calibration = logistic(rows[:, 1:], rows[:, 0], penalty=0.1)
    shares = {r[label]: r["count"] for r in labels.where(f"{label} IN (0, 1)").groupBy(label).count().collect()}
    calibration[-1] += np.log(shares[1] / shares[0]) - np.log(rows[:, 0].mean() / (1 - rows[:, 0].mean()))
    return Model((machines[0].weights + machines[1].weights) / 2, (machines[0].constant + machines[1].constant) / 2, calibration)
