"""Near duplicates by weighted MinHash over five-word shingles.

Signatures follow BagMinHash: every unit of a shingle's weight owns a Poisson
process of points in time, each point falls into a random slot of the
signature, and a slot keeps its first point.  Two texts agree in a slot with a
chance equal to their weighted Jaccard similarity.  Only points before a common
deadline are drawn, and the deadline moves on only while slots are empty, so a
long text costs one number per shingle.

Texts that share a band of slots are candidates.  Each bucket of a band
compares its members with one leader, drawn anew for every band, so a bucket
of any size gives one pair per member, and with its hub, the member that meets
the most texts: edits of one original thus meet the original.  The pairs are
checked on the shingles themselves, and linked texts form classes.  Then all
members of a bucket that are still in different classes are compared, large
buckets in tiles of bounded size, so no link between texts that share a bucket
is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqgrid.llm.copies import mark_groups
from seqgrid.llm.text import Texts, blocks, mix, window_hashes
from seqgrid.plans.output import stored

SHINGLE = 5
SIMILARITY = 0.8
# A pair at similarity 0.8 shares none of 24 bands of 5 slots with a chance of 0.00007.
BANDS, ROWS = 24, 5
# Larger buckets are compared in tiles of at most about TILE by TILE texts.
SMALL, TILE = 32, 1024
# Words of 64 bits in the bitmap of a text's shingles.
BITMAP = 32
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text and code of every unit of shingle weight, sorted; the ``k``-th repeat of a shingle has a code of its own.

    Up to four words make one shingle; a text without words has none.
    """
    doc, start, end = texts.words
    words = texts.hashes(start, end)
    value, at = window_hashes(doc, words, SHINGLE)
    owner = doc[at]
    count = np.bincount(doc, minlength=texts.n)
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    if len(short):
        first = np.searchsorted(doc, short)
        whole = texts.hashes(start[first], end[first + count[short] - 1])
        owner, value = np.concatenate([owner, short]), np.concatenate([value, whole])
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    fresh = np.ones(len(value), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    heads = np.flatnonzero(fresh)
    repeat = np.arange(len(value)) - heads[np.cumsum(fresh) - 1] if len(value) else np.zeros(0, np.int64)
    return owner, mix(value + repeat.astype(np.uint64) * _GOLDEN)


def signatures(owner: np.ndarray, units: np.ndarray, n: int, slots: int) -> np.ndarray:
    """An ``n`` by ``slots`` array of codes; rows without units stay zero."""
    out = np.zeros((n, slots), np.uint64)
    weight = np.bincount(owner, minlength=n)
    # Points come at rate 1 per unit.  By this time, a text has slots * (ln slots + 4) of them on average.
    step = slots * (np.log(slots) + 4) / np.maximum(weight, 1)
    deadline = step.copy()
    state, time = units, np.zeros(len(units))
    points: list[tuple[np.ndarray, ...]] = []
    live = np.arange(len(units))
    todo = weight > 0
    waiting: list[tuple[np.ndarray, ...]] = []
    while todo.any():
        while len(live):
            state = mix(state + _GOLDEN)
            time = time - np.log((state >> np.uint64(11)).astype(np.float64) * 2.0 ** -53 + 2.0 ** -54)
            due = time <= deadline[owner[live]]
            waiting.append((live[~due], state[~due], time[~due]))
            live, state, time = live[due], state[due], time[due]
            points.append((owner[live], (mix(state) % np.uint64(slots)).astype(np.int64), time, state))
        doc, slot, when, code = map(np.concatenate, zip(*points))
        order = np.argsort(-when, kind="stable")  # the earliest is written last
        out[doc[order], slot[order]] = code[order]
        todo &= (out == 0).any(axis=1)
        if todo.any():  # rare: go on with these texts' next points
            deadline[todo] += step[todo]
            live, state, time = map(np.concatenate, zip(*waiting))
            points, waiting = [(doc, slot, when, code)], []
            again = todo[owner[live]]
            due = again & (time <= deadline[owner[live]])
            waiting.append((live[again & ~due], state[again & ~due], time[again & ~due]))
            live, state, time = live[due], state[due], time[due]
            points.append((owner[live], (mix(state) % np.uint64(slots)).astype(np.int64), time, state))
    return out


def fingerprints(owner: np.ndarray, units: np.ndarray, n: int) -> np.ndarray:
    """Two 64-bit sums per text that are equal for equal bags of shingles."""
    out = np.zeros((n, 2), np.uint64)
    for k in range(2):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(units + np.uint64(k + 1)), dtype=np.uint64)])
        edges = np.searchsorted(owner, np.arange(n + 1))
        out[:, k] = sums[edges[1:]] - sums[edges[:-1]]
    return out


def sketch(docs: DataFrame, doc_id: str, text: str, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Id, ``bag`` (equal for equal bags of shingles; NULL without words) and ``bands``, an array of hashes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts = Texts(block.column("text"))
            owner, units = shingles(texts)
            signed = signatures(owner, units, texts.n, bands * rows).reshape(texts.n, bands, rows)
            value = np.broadcast_to(np.arange(bands, dtype=np.uint64), (texts.n, bands))
            for k in range(rows):
                value = mix(value * _GOLDEN + signed[:, :, k])
            found = np.bincount(owner, minlength=texts.n) > 0
            bag = [b.tobytes() if f else None for b, f in zip(fingerprints(owner, units, texts.n), found)]
            hashes = pa.ListArray.from_arrays(np.arange(0, texts.n * bands + 1, bands, dtype=np.int32),
                                              pa.array(np.ascontiguousarray(value).view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(bag, pa.binary()), hashes],
                                             names=["id", "bag", "bands"])

    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    return source.mapInArrow(run, "id long, bag binary, bands array<long>")


def shared_buckets(sketches: DataFrame) -> DataFrame:
    """Members of every bucket that holds several texts: ``id``, ``bucket``, its size ``n`` and its ``leader``.

    ``sketches`` holds one row per bag.  A band's hash differs from all other
    bands' hashes, so it names the bucket alone.
    """
    members = sketches.select("id", F.explode("bands").alias("bucket"))
    rank = F.struct(F.xxhash64("id", "bucket").alias("draw"), "id")
    leaders = members.groupBy("bucket").agg(F.min(rank)["id"].alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Stored, so that the join sees plain tables on both sides and can split a bucket that holds many texts.
    return stored(members.join(stored(leaders, "band-leaders"), "bucket"), "shared-buckets")


def _pairs(met: DataFrame) -> DataFrame:
    return met.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()


def hub_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs (a, b) of each bucket's members with the one whose buckets hold the most texts."""
    met = buckets.groupBy("id").agg(F.sum("n").alias("met"))
    hubs = (buckets.where("n > 2").join(met, "id").groupBy("bucket")
            .agg(F.max(F.struct("met", "id"))["id"].alias("leader")))
    return _pairs(buckets.drop("leader").join(stored(hubs, "band-hubs"), "bucket").where("id <> leader"))


def tile_pairs(table: pa.Table, similarity: float) -> pa.Table:
    """The pairs (a, b) of a tile's rows and columns that are in different classes and that their bitmaps do not rule out."""
    ids, root, main, tile, across, row, column, n = (
        table.column(c).to_numpy() for c in ("id", "root", "main", "tile", "across", "row", "column", "n"))
    bits = table.column("bits").combine_chunks().flatten().to_numpy().view(np.uint8).reshape(len(ids), -1)
    bits = np.unpackbits(bits, axis=1).astype(np.float32)
    left = np.flatnonzero((root != main) & (row == tile // across))
    right = np.flatnonzero(column == tile % across)
    unset = n - bits.sum(axis=1)
    most = bits[left] @ bits[right].T + np.minimum(unset[left][:, None], unset[right])
    near = (most >= similarity * (n[left][:, None] + n[right] - most)) & (root[left][:, None] != root[right])
    x, y = (ids[side[k]] for side, k in zip((left, right), np.nonzero(near)))
    return pa.table({"a": np.minimum(x, y), "b": np.maximum(x, y)})


def open_pairs(buckets: DataFrame, roots: DataFrame, units: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) of texts that share a bucket but no class, but for some that are surely not similar enough.

    At least one text of such a pair is outside its bucket's largest class.
    These texts are the rows of a large bucket's tiles, all members are the
    columns, so a bucket with few texts outside costs little more than its size.
    """
    placed = stored(buckets.where("n > 2").join(roots, "id", "left")
                    .select("id", "bucket", F.coalesce("root", "id").alias("root")), "near-placed")
    mixed = (placed.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("texts")).groupBy("bucket")
             .agg(F.sum("texts").alias("all"), F.max(F.struct("texts", "root")).alias("top")).where("all > top.texts")
             .select("bucket", "all", (F.col("all") - F.col("top.texts")).alias("outside"), F.col("top.root").alias("main")))
    members = stored(placed.join(stored(mixed, "mixed-buckets"), "bucket"), "near-apart")
    few = members.where(F.col("all") <= SMALL).select("bucket", "id", "root")
    other = few.select("bucket", F.col("id").alias("leader"), F.col("root").alias("other"))
    met = few.join(other, (few.bucket == other.bucket) & (F.col("id") < F.col("leader")) & (F.col("root") != F.col("other")))
    parts = lambda texts: F.ceil(F.col(texts) / TILE)
    part = lambda texts: F.pmod(F.xxhash64("id"), parts(texts))
    upto = lambda count: F.sequence(F.lit(0).cast("long"), count - 1)
    as_row = F.when(F.col("root") != F.col("main"), F.transform(upto(F.col("across")), lambda k: F.col("row") * F.col("across") + k))
    as_column = F.transform(upto(parts("outside")), lambda k: k * F.col("across") + F.col("column"))
    tiles = (members.where(F.col("all") > SMALL)
             .select("bucket", "id", "root", "main", "outside", parts("all").alias("across"), part("outside").alias("row"), part("all").alias("column"))
             .withColumn("tile", F.explode(F.array_union(F.coalesce(as_row, F.array().cast("array<bigint>")), as_column)))
             .join(units.select("id", "n", "bits"), "id"))
    compared = tiles.groupBy("bucket", "tile").applyInArrow(lambda table: tile_pairs(table, similarity), "a long, b long")
    return _pairs(met).union(compared).distinct()


def confirmed(pairs: DataFrame, units: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose bags of shingles are similar enough.

    A bit that one bag sets and the other does not stands for at least one
    unit that they do not share.  This bound rules most pairs out without
    their shingles, and never a pair that is similar enough.
    """
    side = lambda end: units.select(F.col("id").alias(end), F.col("n").alias(f"n_{end}"), F.col("bits").alias(f"bits_{end}"))
    alone = lambda x, y: F.aggregate(F.zip_with(f"bits_{x}", f"bits_{y}", lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q)))),
                                     F.lit(0), lambda total, more: total + more)
    enough = lambda shared, left, right: shared >= similarity * (left + right - shared)
    most = F.least(F.col("n_a") - alone("a", "b"), F.col("n_b") - alone("b", "a"))
    # Stored, so that Spark knows how few pairs are left when it picks the joins with the shingles.
    close = stored(pairs.join(side("a"), "a").join(side("b"), "b").where(enough(most, F.col("n_a"), F.col("n_b")))
                   .select("a", "b"), "near-close")
    left = close.join(units.select(F.col("id").alias("a"), F.col("units").alias("left")), "a")
    right = close.join(units.select(F.col("id").alias("b"), F.col("units").alias("right")), "b")
    shared = F.size(F.array_intersect("left", "right"))
    return left.join(right, ["a", "b"]).where(enough(shared, F.size("left"), F.size("right"))).select("a", "b")


def bags(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Id, ``units`` (the codes of all shingle weight), their number ``n`` and ``bits``, a bitmap of the codes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts = Texts(block.column("text"))
            owner, units = shingles(texts)
            edges = np.searchsorted(owner, np.arange(texts.n + 1)).astype(np.int32)
            bits = np.zeros(texts.n * BITMAP, np.uint64)
            np.bitwise_or.at(bits, owner * BITMAP + (units >> np.uint64(6)).astype(np.int64) % BITMAP,
                             np.uint64(1) << (units & np.uint64(63)))
            starts = np.arange(0, texts.n * BITMAP + 1, BITMAP, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(np.diff(edges)), pa.ListArray.from_arrays(starts, pa.array(bits.view(np.int64))),
                 pa.ListArray.from_arrays(edges, pa.array(units.view(np.int64)))],
                names=["id", "n", "bits", "units"])

    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    return source.mapInArrow(run, "id long, n int, bits array<long>, units array<long>")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id that its links (a, b) lead to.

    Every round takes the smallest root among the neighbours and then that
    root's own root, so chains shorten by half.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")), "links")
    roots = stored(both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("root").alias("near"))
        step = roots.join(near, "id").select("id", F.col("root").alias("old"), F.least("root", "near").alias("mid"))
        jump = roots.select(F.col("id").alias("mid"), F.col("root").alias("far"))
        after = stored(step.join(jump, "mid", "left")
                       .select("id", "old", F.least("mid", F.coalesce("far", "mid")).alias("root")), "roots")
        roots = after.drop("old")
        if after.where("old <> root").isEmpty():
            return roots


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: the id, ``class_id`` and ``kept``.

    Documents are linked when the weighted Jaccard similarity of their
    five-word shingles is at least ``similarity``; a class is what links
    connect, named after its smallest id, which is the one kept.  Documents
    with equal bags are copies and share a class.  NULL, empty and blank texts
    share nothing and form classes of their own.  Repeated rows share a verdict.
    """
    sketches = stored(sketch(docs, doc_id, text), "near-sketches")
    members = stored(mark_groups(sketches.where("bag IS NOT NULL").select("id", "bag"), "id", "bag")
                     .select("id", F.col("keep_id").alias("bag_id")), "near-members")
    single = sketches.join(members.where("id = bag_id").select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    buckets = shared_buckets(single)
    pairs = stored(_pairs(buckets.where("id <> leader")).union(hub_pairs(buckets)).distinct(), "near-pairs")
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    # The candidates grow with the corpus, so they are not broadcast, however few they are in a small one.
    texts = source.join(buckets.select("id").distinct().hint("merge"), "id", "left_semi").dropDuplicates(["id"])
    units = stored(bags(texts, "id", "text"), "near-bags")
    roots = components(stored(confirmed(pairs, units, similarity), "near-links"))
    more = stored(confirmed(stored(open_pairs(buckets, roots, units, similarity), "near-pairs"), units, similarity), "near-links")
    if not more.isEmpty():
        roots = components(roots.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(more))
    placed = stored(members.join(roots.withColumnRenamed("id", "bag_id"), "bag_id", "left")
                    .select("id", F.coalesce("root", "bag_id").alias("root")), "near-placed")
    names = stored(placed.groupBy("root").agg(F.min("id").alias("class_id")), "near-names")
    classed = placed.join(names, "root").select("id", "class_id")
    blank = sketches.where("bag IS NULL").select("id", F.col("id").alias("class_id"))
    return classed.unionByName(blank).select(F.col("id").alias(doc_id), "class_id",
                                             F.col("id").eqNullSafe(F.col("class_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class; all columns unchanged."""
    losers = near_duplicates(docs, doc_id, text).where("NOT kept").select(doc_id)
    return docs.join(losers, doc_id, "left_anti").select(docs.columns)
