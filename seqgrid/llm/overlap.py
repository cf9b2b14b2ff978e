"""An exact join of texts whose sets of three-word shingles overlap almost completely.

Two sets that are similar enough differ in few shingles, at most ``h`` for sets
of a given size.  Shingles are hashed into more than ``h`` segments, so some
segments of such a pair are equal, and texts that share no segment need no
comparison.  The rules of the partition:

* sets meet others of about their own size only, so every size band has
  segments of its own, and a set near the upper end of its band also joins the
  next one;
* a segment is indexed under its shingles (it finds equal segments and counts
  for one difference) or also under all its shingles but one (it finds segments
  that differ by one and counts for two).  The second kind allows fewer, larger
  segments but has an entry per shingle; each band takes the cheapest blend;
* bands have a few segments to spare.  A set may leave as many crowded buckets
  as there are spare segments, say those of a boilerplate text, because a
  similar set then still meets it in another one.

Pairs of a bucket are verified on their shingles.  Members meet the one of them
that meets the most texts first, and afterwards all members that are still
apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqgrid.llm.copies import mark_groups
from seqgrid.llm.near import BITMAP, components, fingerprints, hub_pairs, open_pairs
from seqgrid.llm.text import Texts, blocks, mix, window_hashes
from seqgrid.plans.output import stored

SHINGLE = 3
PERCENT = 90
# The largest set of a band has about this many times the shingles of the smallest one.
BAND_WIDTH = 1.35
# Weight of a chance meeting in a segment without shingles, against one index entry; it halves with every shingle.
CHANCE = 100
# Buckets with more sets than this are crowded.
CROWDED = 200
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


@lru_cache
def bands(percent: int) -> dict[str, np.ndarray]:
    """Size bands: the smallest size ``low``, the differences ``h`` that a pair may have, and the segments.

    ``exact`` segments count for one difference, ``loose`` ones for two;
    together they cover ``h + 1 + spare``.
    """
    low, rows = 1, []
    while low < 1 << 31:
        high = max(low, int(low * BAND_WIDTH))
        h = (100 - percent) * 2 * high // (100 + percent)
        spare = 1 + h // 8
        cover = h + 1 + spare

        def cost(loose: int) -> float:
            segments = cover - loose
            held = high / segments
            return segments * (1 + CHANCE * 0.5 ** held) + loose * held

        loose = min(range(cover // 2 + 1), key=cost) if cover < 1000 else 0
        rows.append((low, h, spare, cover - 2 * loose, loose))
        low = high + 1
    return dict(zip(("low", "h", "spare", "exact", "loose"), np.array(rows, np.int64).T))


def shingle_sets(column: pa.Array) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of texts, and text and code of every distinct shingle, sorted; A-Z count as lower case.

    One or two words make one shingle; a text without words has none.
    """
    texts = Texts(column)
    texts.data = _LOWER[texts.data]
    doc, start, end = texts.words
    value, at = window_hashes(doc, texts.hashes(start, end), SHINGLE)
    owner = doc[at]
    count = np.bincount(doc, minlength=texts.n)
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    if len(short):
        # Words are hashed one by one, since the white space between them does not matter.
        first = np.searchsorted(doc, short)
        words = texts.hashes(start, end)
        other = words[np.minimum(first + 1, len(words) - 1)]
        whole = np.where(count[short] == 1, mix(words[first]), mix(mix(words[first]) + other * _GOLDEN))
        owner, value = np.concatenate([owner, short]), np.concatenate([value, whole])
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    fresh = np.ones(len(value), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    return texts.n, owner[fresh], value[fresh]


def entries(owner: np.ndarray, codes: np.ndarray, n: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index entries as pairs of text and bucket, and the spare segments of each text's even and odd band.

    The lowest bit of a bucket tells the parity of its band, the next one
    whether it is an exact segment, which a set may leave.
    """
    band = bands(percent)
    size = np.bincount(owner, minlength=n)
    home = np.searchsorted(band["low"], size, side="right") - 1
    spare = np.zeros((n, 2), np.int64)
    texts, buckets = [], []
    for step in (0, 1):
        k = np.minimum(home + step, len(band["low"]) - 1)
        # Sets with h = 0 are similar to equal ones only.
        inside = (size > 0) & (band["h"][k] > 0)
        if step:
            inside &= 100 * size >= percent * band["low"][k]
        segments = np.where(inside, band["exact"][k] + band["loose"][k], 0)
        spare[inside, k[inside] % 2] = band["spare"][k[inside]]
        first = np.cumsum(segments) - segments
        text = np.repeat(np.arange(n), segments)
        number = np.arange(len(text)) - first[text]
        key = mix(k[text].astype(np.uint64) << np.uint64(32) | number.astype(np.uint64))
        within = inside[owner]
        t, code = owner[within], mix(codes[within] + k[owner[within]].astype(np.uint64) * _GOLDEN)
        slot = first[t] + ((code >> np.uint64(20)) % segments[t].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(len(text), np.uint64)
        np.add.at(sums, slot, code)
        loose = number < band["loose"][k[text]]
        flags = (k[text] % 2 + np.where(loose, 0, 2)).astype(np.uint64)
        less = loose[slot]
        both_text = np.concatenate([text, t[less]])
        value = mix(np.concatenate([sums, sums[slot[less]] - code[less]]) + np.concatenate([key, key[slot[less]]]))
        texts.append(both_text)
        buckets.append(value & ~np.uint64(3) | np.concatenate([flags, flags[slot[less]]]))
    return np.concatenate(texts), np.concatenate(buckets), spare


def _lists(owner: np.ndarray, values: np.ndarray, n: int) -> pa.ListArray:
    """One list per text; ``owner`` is sorted."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), pa.array(values.view(np.int64)))


def index(docs: DataFrame, doc_id: str, text: str, percent: int) -> DataFrame:
    """Id, set size ``n``, ``bag`` (equal for equal sets; NULL if empty), ``buckets`` and ``spare`` of every document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            n, owner, codes = shingle_sets(block.column("text"))
            size = np.bincount(owner, minlength=n)
            bag = [b.tobytes() if s else None for b, s in zip(fingerprints(owner, codes, n), size)]
            entry, bucket, spare = entries(owner, codes, n, percent)
            order = np.argsort(entry, kind="stable")
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(size), pa.array(bag, pa.binary()), _lists(entry[order], bucket[order], n),
                 _lists(np.repeat(np.arange(n), 2), spare.ravel(), n)], names=["id", "n", "bag", "buckets", "spare"])

    return _texts(docs, doc_id, text).mapInArrow(run, "id long, n long, bag binary, buckets array<long>, spare array<long>")


def _texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))


def sets(texts: DataFrame) -> DataFrame:
    """Id, set size ``n``, ``bits`` (a bitmap of the shingles) and ``units`` (their codes)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            n, owner, codes = shingle_sets(block.column("text"))
            bits = np.zeros(n * BITMAP, np.uint64)
            np.bitwise_or.at(bits, owner * BITMAP + (codes >> np.uint64(6)).astype(np.int64) % BITMAP, np.uint64(1) << (codes & np.uint64(63)))
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(np.bincount(owner, minlength=n), pa.int32()),
                 _lists(np.repeat(np.arange(n), BITMAP), bits, n), _lists(owner, codes, n)], names=["id", "n", "bits", "units"])

    return texts.mapInArrow(run, "id long, n int, bits array<long>, units array<long>")


def meeting_places(indexed: DataFrame) -> DataFrame:
    """Members of every bucket that several sets share: ``id``, ``bucket``, its size ``n`` and its ``leader``.

    Sets leave their crowded buckets where enough others are left.
    """
    members = indexed.select("id", F.explode("buckets").alias("bucket"))
    leaders = members.groupBy("bucket").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Shared buckets grow with the corpus, so they are not broadcast, however few they are in a small one.
    shared = stored(members.join(stored(leaders, "segment-leaders").hint("merge"), "bucket"), "shared-segments")
    crowded = shared.where((F.col("n") > CROWDED) & (F.col("bucket").bitwiseAND(2) != 0)).select("id", "bucket")
    leaving = (crowded.groupBy("id", F.col("bucket").bitwiseAND(1).cast("int").alias("odd")).agg(F.count(F.lit(1)).alias("left"))
               .join(indexed.select("id", "spare"), "id").where(F.col("left") <= F.get("spare", F.col("odd"))).select("id", "odd"))
    gone = crowded.join(leaving, (crowded.id == leaving.id) & (crowded.bucket.bitwiseAND(1) == leaving.odd), "left_semi")
    return stored(shared.join(gone, ["id", "bucket"], "left_anti"), "kept-segments")


def verified(pairs: DataFrame, units: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough.

    A bit that only one bitmap has stands for a shingle that only one set has,
    which rules most other pairs out.  Of the pairs left, one set travels to the
    other.  Pairs and sets both grow with the corpus, so neither is broadcast.
    """
    side = lambda end: units.select(F.col("id").alias(end), F.struct("n", "bits").alias(f"of_{end}")).hint("merge")
    enough = lambda shared, sizes: 100 * shared >= percent * (sizes - shared)
    alone = lambda x, y: F.aggregate(F.zip_with(f"of_{x}.bits", f"of_{y}.bits", lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q)))),
                                     F.lit(0), lambda total, more: total + more)
    most = F.least(F.col("of_a.n") - alone("a", "b"), F.col("of_b.n") - alone("b", "a"))
    close = stored(pairs.join(side("a"), "a").join(side("b"), "b").where(enough(most, F.col("of_a.n") + F.col("of_b.n")))
                   .select("a", "b"), "overlap-close")
    whole = lambda end: units.select(F.col("id").alias(end), F.col("units").alias(f"set_{end}")).hint("merge")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (close.join(whole("a"), "a").join(whole("b"), "b")
            .where(enough(shared, F.size("set_a") + F.size("set_b"))).select("a", "b"))


def overlapping(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per document: the id, ``n_shingles`` and ``component_id``.

    Two documents are linked when at least ``percent`` percent of the union of
    their shingles is common to both; a component is what links connect, named
    after its smallest id.  Documents with equal sets are linked.  NULL, empty
    and blank texts have no shingles and no links.  Repeated rows get equal
    results.  An empty table gives an empty result; other columns are ignored.
    """
    indexed = stored(index(docs, doc_id, text, percent), "segment-index")
    members = stored(mark_groups(indexed.where("bag IS NOT NULL").select("id", "bag", "n"), "id", "bag")
                     .select("id", "n", F.col("keep_id").alias("bag_id")), "set-members")
    single = indexed.join(members.where("id = bag_id").select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    places = meeting_places(stored(single.select("id", "buckets", "spare"), "distinct-sets"))
    # A larger bucket is compared with its hub alone, the member that meets the most texts.
    first = places.where("n = 2 AND id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b"))
    pairs = stored(first.union(hub_pairs(places)).distinct(), "segment-pairs")
    texts = _texts(docs, doc_id, text).join(places.select("id").distinct().hint("merge"), "id", "left_semi").dropDuplicates(["id"])
    units = stored(sets(texts), "shingle-sets")
    roots = components(stored(verified(pairs, units, percent), "overlap-links"))
    more = stored(verified(stored(open_pairs(places, roots, units, percent / 100), "segment-pairs"), units, percent), "overlap-links")
    if not more.isEmpty():
        roots = components(roots.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(more))
    placed = stored(members.join(roots.withColumnRenamed("id", "bag_id"), "bag_id", "left")
                    .select("id", "n", F.coalesce("root", "bag_id").alias("root")), "overlap-placed")
    names = placed.groupBy("root").agg(F.min("id").alias("component_id"))
    blank = indexed.where("bag IS NULL").select("id", "n", F.col("id").alias("component_id"))
    return (placed.join(names, "root").select("id", "n", "component_id").unionByName(blank)
            .select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), "component_id"))
