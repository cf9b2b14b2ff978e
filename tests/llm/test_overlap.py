"""The join of overlapping texts against a comparison of all pairs of sets."""

import random
from itertools import combinations

import numpy as np
import pytest

from seqgrid.llm import overlap


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[k:k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())


def plain_version(texts, percent=90):
    bag = {i: shingles(t) for i, t in texts}
    root = {i: i for i in bag}
    for a, b in combinations(sorted(bag), 2):
        if bag[a] and 100 * len(bag[a] & bag[b]) >= percent * len(bag[a] | bag[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    return sorted((i, len(bag[i]), root[i]) for i in bag)


@pytest.mark.parametrize("crowded", [overlap.CROWDED, 2])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(overlap, "CROWDED", crowded)
    draw, texts = random.Random(crowded), []
    common = " ".join(f"c{k}" for k in range(40))
    for size in (1, 2, 3, 5, 11, 12, 14, 20, 25, 33, 60, 61, 90, 200, 700):
        for _ in range(3):
            base = [f"w{draw.randrange(5000)}" for _ in range(size)]
            for copy in range(5):
                edit = [w if draw.random() > 0.008 * copy else f"new{draw.randrange(99)}" for w in base]
                texts.append(" ".join(edit[:len(edit) - copy * size // 80]) + (" " + common if size == 60 else ""))
    texts += [None, "", " \n ", "One Two", "one\ttwo", "ONE", "É x y z", "é x y z", "a " * 5000, "a " * 4000, texts[50], texts[60].upper()]
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, n long")
    found = sorted(map(tuple, overlap.overlapping(docs).collect()))
    expected = plain_version(rows)
    assert found == expected
    assert len({r for *_, r in expected}) < len(expected) * 0.6
    assert overlap.overlapping(docs.where("false")).isEmpty()


def test_similar_sets_share_more_buckets_than_they_may_leave():
    draw = np.random.default_rng(3)
    for size in [10, 11, 13, 17, 19, 20, 26, 27, 38, 40, 57, 100, 333, 2000]:
        h = size - -(-90 * size // 100)
        for gone in {1, h // 2, h} - {0}:
            codes = draw.integers(0, 1 << 63, size, dtype=np.uint64)
            owner = np.repeat([0, 1], [size, size - gone])
            text, bucket, spare = overlap.entries(owner, np.concatenate([np.sort(codes), np.sort(codes[gone:])]), 2, 90)
            shared = np.intersect1d(bucket[text == 0], bucket[text == 1]).astype(np.int64)
            # A loose segment can not be left; an exact one takes up one spare segment.
            stays = [(shared[(shared & 1) == odd] & 2 == 0).any() or ((shared & 1) == odd).sum() > spare[:, odd].max() for odd in (0, 1)]
            assert any(stays), (size, gone)
