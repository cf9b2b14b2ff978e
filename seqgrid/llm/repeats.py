"""Removing long byte strings that an earlier document already has.

Suffix sorting by induction orders a few sampled suffixes and derives all
others from them.  Here the samples are anchors: the position with the least
hash among those where a 50-byte window can hold a 24-byte string.  Equal
windows have equal anchors at the same place, so windows meet by their anchor.

1. A first exchange of short hashes tells which anchors occur in more than one
   document.  Most do not, and need nothing more.
2. The others write tuples: an anchor's document, position and the bytes of all
   windows that it stands for.  Spark's shuffle files hold these runs on disk
   and bring the tuples of an anchor together.
3. Each bucket sorts what follows and what precedes its anchors, with the
   lengths of the common prefixes of neighbours.  Windows are never sorted as
   strings: whether two are equal follows from those lengths, one step further
   left from the anchor each time.
4. The marked windows go back to their documents, which drop the bytes.

Nothing is sampled away: every 50-byte string of every text belongs to exactly
one anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqgrid.llm.text import Texts, blocks, mix

LENGTH = 50
ANCHOR = 24
STEPS = LENGTH - ANCHOR + 1  # places of an anchor in a window; one bit each
# Text per bucket of documents, and texts that are looked at together.
BUCKET_BYTES = 6 << 20
BLOCK = 2 << 20
_TUPLES = ("ids", "rows", "doc", "at", "left", "size", "bytes")
_PLACE = np.uint64((1 << 31) - 1)
_LISTS = pa.schema([("bucket", pa.int64()), ("home", pa.int64()), ("low", pa.binary()), ("high", pa.binary())])
_FLAGS = pa.schema([("home", pa.int64()), ("bucket", pa.int64()), ("n", pa.int64()), ("flags", pa.binary())])
_MARKS = pa.schema([("home", pa.int64()), ("marks", pa.binary())])
_PACKED = pa.schema([("bucket", pa.int64()), ("home", pa.int64()), ("n", pa.int64()), ("marks", pa.binary()), *((c, pa.binary()) for c in _TUPLES)])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.binary(): "binary", pa.string(): "string"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 24 bytes from each position on."""
    padded = np.concatenate([data, np.zeros(ANCHOR, np.uint8)])
    eight = np.ndarray(len(data) + 16, "<u8", padded, strides=(1,)).copy()
    value = eight[:-16] * np.uint64(0x9E3779B97F4A7C15)
    value ^= eight[8:-8] * np.uint64(0xC2B2AE3D27D4EB4F)
    value = (value ^ value >> np.uint64(31)) + eight[16:] * np.uint64(0xD6E8FEB86659FD93)
    return (value ^ value >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def anchored_runs(texts: Texts) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first byte, end, anchor's position, anchor's hash."""
    n = len(texts.data)
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes = _anchor_hashes(texts.data)
    least = hashes & ~_PLACE | np.arange(n, dtype=np.uint64)
    width = 1
    while 2 * width <= STEPS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - STEPS + width], least[STEPS - width:])[:n - LENGTH + 1]
    anchor = (least & _PLACE).astype(np.int64)
    inside = np.ones(n + 1, bool)
    tails = texts.offsets[1:, None] - np.arange(1, LENGTH)
    inside[tails[tails >= texts.offsets[:-1, None]]] = False
    inside = inside[:len(anchor)]
    change = anchor[1:] != anchor[:-1]
    first, last = inside.copy(), inside.copy()
    first[1:] &= change | ~inside[:-1]
    last[:-1] &= change | ~inside[1:]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + LENGTH, anchor[start], hashes[anchor[start]]


def _bytes_of(ranges_start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions of all bytes of the given ranges, end to end."""
    return np.arange(size.sum()) + np.repeat(ranges_start - np.cumsum(size) + size, size)


def _places(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each anchor, and a code of 40 bits within the bucket."""
    code = mix(hashes)
    return (code % np.uint64(buckets)).astype(np.int64), code // np.uint64(buckets) & np.uint64((1 << 40) - 1)


def _listed(docs: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct anchors of a group of documents, sorted by bucket and code, and whether two of the documents have it."""
    found = [np.zeros((3, 0), np.uint64)]
    for block in blocks(docs.to_batches(), size=BLOCK):
        texts = Texts(block.column("text"))
        start, _, _, hashes = anchored_runs(texts)
        bucket, code = _places(hashes, buckets)
        doc = np.searchsorted(texts.offsets, start, side="right") - 1
        found.append(np.stack([bucket.astype(np.uint64), code, block.column("row").to_numpy()[doc].view(np.uint64)]))
    bucket, code, row = np.concatenate(found, axis=1)
    order = np.lexsort((row, code, bucket))
    bucket, code, row = bucket[order], code[order], row[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (bucket[1:] != bucket[:-1])
    head = np.flatnonzero(new)
    last = np.append(head[1:], len(row))[:len(head)] - 1
    return bucket[head].astype(np.int64), code[head], row[head] != row[last]


def list_anchors(docs: pa.Table, buckets: int) -> pa.Table:
    """One row per bucket with the sorted codes of a group of documents."""
    home = docs.column("home")[0].as_py()
    bucket, code, _ = _listed(docs, buckets)
    edges = np.searchsorted(bucket, np.arange(buckets + 1))
    rows = [{"bucket": b, "home": home, "low": code[x:y].astype(np.uint32).tobytes(), "high": (code[x:y] >> np.uint64(32)).astype(np.uint8).tobytes()}
            for b, (x, y) in enumerate(zip(edges.tolist(), edges[1:].tolist())) if x < y]
    return pa.Table.from_pylist(rows, _LISTS)


def find_shared(lists: pa.Table) -> pa.Table:
    """For each list of one bucket, a bit per code that tells whether another list has it too."""
    rows = lists.to_pylist()
    codes = [np.frombuffer(r["low"], np.uint32) | np.frombuffer(r["high"], np.uint8).astype(np.uint64) << np.uint64(32) for r in rows]
    _, which, times = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
    shared = np.split(times[which] > 1, np.cumsum([len(c) for c in codes])[:-1])
    return pa.Table.from_pylist([{"home": r["home"], "bucket": r["bucket"], "n": len(f), "flags": np.packbits(f).tobytes()}
                                 for r, f in zip(rows, shared)], _FLAGS)


def write_shared(docs: pa.Table, flags: pa.Table, buckets: int) -> pa.Table:
    """The packed tuples and marks of a group of documents, for anchors that occur in several documents."""
    rows = []
    if docs.num_rows:
        bucket, code, near = _listed(docs, buckets)
        parts = sorted(flags.to_pylist(), key=lambda r: r["bucket"])
        far = [np.unpackbits(np.frombuffer(r["flags"], np.uint8), count=r["n"]).astype(bool) for r in parts]
        wanted = near | np.concatenate([np.zeros(0, bool), *far])
        keys = np.sort((bucket.astype(np.uint64) << np.uint64(40) | code)[wanted])
        for block in blocks(docs.to_batches(), size=BLOCK):
            rows += write_tuples(block, buckets, keys)
    return pa.Table.from_pylist([{"home": r["bucket"]} | r for r in rows], _PACKED)


def write_tuples(block: pa.RecordBatch, buckets: int, wanted: np.ndarray) -> Iterator[dict]:
    """Rows of packed tuples per bucket, and of packed marks for what the block settles itself."""
    texts = Texts(block.column("text"))
    ids = block.column("id").fill_null(2 ** 63 - 1).to_numpy(zero_copy_only=False)
    rows = block.column("row").to_numpy()
    start, end, anchor, hashes = anchored_runs(texts)
    bucket, code = _places(hashes, buckets)
    keys = bucket.astype(np.uint64) << np.uint64(40) | code
    at = np.minimum(np.searchsorted(wanted, keys), max(0, len(wanted) - 1))
    shared = wanted[at] == keys if len(wanted) else np.zeros(len(keys), bool)
    if not shared.any():
        return
    start, end, anchor, bucket = (x[shared] for x in (start, end, anchor, bucket))
    doc = np.searchsorted(texts.offsets, start, side="right") - 1
    # Of equal runs, only the smallest document's leave the block: all others repeat it.
    order = np.lexsort((ids[doc], same := texts.hashes(start, end)))
    head = np.append(True, same[order][1:] != same[order][:-1])
    smallest = ids[doc[order]][head][np.cumsum(head) - 1]
    settled = np.zeros(len(start), bool)
    settled[order] = ids[doc[order]] > smallest
    low, high = (anchor - end + LENGTH).astype(np.uint64), (anchor - start).astype(np.uint64)
    one = np.uint64(1)
    every = (one << high + one) - (one << low)
    yield from pack_marks(rows[doc[settled]], (anchor - texts.offsets[doc])[settled], every[settled], buckets)
    bucket[settled] = buckets
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    codec = pa.Codec("zstd", 1)
    for b in np.flatnonzero(np.diff(edges)):
        of = order[edges[b]:edges[b + 1]]
        docs, which = np.unique(doc[of], return_inverse=True)
        size = end[of] - start[of]
        values = (ids[docs], rows[docs], which.astype(np.uint32), (anchor[of] - texts.offsets[doc[of]]).astype(np.uint32),
                  (anchor[of] - start[of]).astype(np.uint8), size.astype(np.uint8), texts.data[_bytes_of(start[of], size)])
        packed = dict(zip(_TUPLES, (v.tobytes() for v in values)))
        yield {"bucket": int(b), "n": int(size.sum()), **packed, "bytes": codec.compress(packed["bytes"], asbytes=True)}


def pack_marks(rows: np.ndarray, at: np.ndarray, windows: np.ndarray, buckets: int) -> Iterator[dict]:
    """Marks by the bucket of their document: row key, anchor position, and a bit per window that ends there."""
    bucket = rows % buckets
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(edges)):
        of = order[edges[b]:edges[b + 1]]
        yield {"bucket": int(b), "marks": b"".join((rows[of].tobytes(), at[of].astype(np.int64).tobytes(), windows[of].tobytes()))}


def _sorted_with_prefixes(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the rows of a byte matrix, and how many bytes each shares with the one before it."""
    width = strings.shape[1]
    order = np.argsort(strings.view(f"S{width}").ravel(), kind="stable")
    ranked = strings[order]
    shared = np.zeros(len(order), np.int64)
    differs = ranked[1:] != ranked[:-1]
    shared[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    return order, shared


def repeated_windows(doc: np.ndarray, left: np.ndarray, size: np.ndarray, data: np.ndarray) -> np.ndarray:
    """For each tuple, a bit per window that a smaller document has too; bit ``k``: the window from ``k`` bytes left of the anchor."""
    marks = np.zeros(len(doc), np.uint64)
    start = np.cumsum(size) - size
    anchor = start + left
    code = _anchor_hashes(data)[anchor]
    _, which, times = np.unique(code, return_inverse=True, return_counts=True)
    rows = np.flatnonzero(times[which] > 1)
    if not len(rows):
        return marks
    data = np.concatenate([np.zeros(STEPS, np.uint8), data, np.zeros(LENGTH, np.uint8)])
    doc, left, right, anchor = doc[rows], left[rows], (size - left)[rows], anchor[rows] + STEPS

    def around(step: np.ndarray, reach: np.ndarray) -> np.ndarray:
        out = np.empty((len(rows), len(step)), np.uint8)
        for a in range(0, len(rows), 1 << 15):
            part = slice(a, a + (1 << 15))
            out[part] = data[anchor[part, None] + step]
        out[np.arange(len(step)) >= reach[:, None]] = 0
        return out

    order, after = _sorted_with_prefixes(around(np.arange(LENGTH), right))
    rows, doc, left, right, anchor = (x[order] for x in (rows, doc, left, right, anchor))
    back, before = _sorted_with_prefixes(around(-1 - np.arange(STEPS - 1), left))
    behind = np.empty(len(rows), np.int64)
    for k in range(STEPS):
        behind[back] = np.cumsum(before < k)
        ahead = np.cumsum(after < LENGTH - k)
        live = np.flatnonzero((left >= k) & (right >= LENGTH - k))
        if not len(live):
            continue
        group = ahead[live] << 32 | behind[live]
        by = np.argsort(group, kind="stable")
        group, owner = group[by], doc[live[by]]
        head = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        least = np.repeat(np.minimum.reduceat(owner, head), np.diff(np.append(head, len(group))))
        marks[rows[live[by[owner > least]]]] |= np.uint64(1) << np.uint64(k)
    return marks


def mark_bucket(table: pa.Table, buckets: int) -> pa.Table:
    """Packed marks of one bucket's tuples; marks that blocks settled pass through."""
    rows = table.to_pylist()
    out = [{"home": r["home"], "marks": r["marks"]} for r in rows if r["marks"] is not None]
    rows = [r for r in rows if r["marks"] is None]
    if not rows:
        return pa.Table.from_pylist(out, _MARKS)
    codec = pa.Codec("zstd")
    read = lambda name, kind: [np.frombuffer(r[name], kind) for r in rows]
    ids, keys, doc = read("ids", np.int64), read("rows", np.int64), read("doc", np.uint32)
    shift = np.cumsum([0, *map(len, ids)])
    doc = np.concatenate([d.astype(np.int64) + s for d, s in zip(doc, shift)])
    at, left, size = (np.concatenate(read(c, k)).astype(np.int64) for c, k in
                      (("at", np.uint32), ("left", np.uint8), ("size", np.uint8)))
    data = np.concatenate([np.frombuffer(codec.decompress(r["bytes"], r["n"]), np.uint8) for r in rows])
    marks = repeated_windows(np.concatenate(ids)[doc], left, size, data)
    hit = marks > 0
    found = pack_marks(np.concatenate(keys)[doc[hit]], at[hit], marks[hit], buckets)
    return pa.Table.from_pylist(out + [{"home": r["bucket"], "marks": r["marks"]} for r in found], _MARKS)


def strip(docs: pa.Table, marks: pa.Table, with_text: bool) -> Iterator[dict]:
    """The digest columns, and the remaining text, of one group's documents, block by block."""
    packed = [np.frombuffer(m, np.int64).reshape(3, -1) for m in marks.column("marks").to_pylist()]
    marked = np.concatenate([np.zeros((3, 0), np.int64), *packed], axis=1)
    marked = marked[:, np.argsort(marked[0], kind="stable")]
    for block in blocks(docs.to_batches(), size=BLOCK):
        texts, keys = Texts(block.column("text")), block.column("row").to_numpy()
        first = np.searchsorted(marked[0], keys)
        times = np.searchsorted(marked[0], keys, side="right") - first
        at = _bytes_of(first, times)
        anchor, windows = np.repeat(texts.offsets[:-1], times) + marked[1, at], marked[2, at]
        edges = np.zeros(len(texts.data) + 1, np.int64)
        for k in range(STEPS):
            start = anchor[windows >> k & 1 == 1] - k
            edges += np.bincount(start, minlength=len(edges)) - np.bincount(start + LENGTH, minlength=len(edges))
        gone = np.cumsum(edges[:-1]) > 0
        removed = texts.totals(gone)
        left, bounds = texts.data[~gone].tobytes(), np.concatenate([[0], np.cumsum(np.diff(texts.offsets) - removed)]).tolist()
        kept = [left[a:b] for a, b in zip(bounds, bounds[1:])]
        out = {"id": block.column("id"), "n_bytes": np.diff(texts.offsets), "n_removed": removed,
               "n_spans": np.bincount(texts.runs(gone)[0], minlength=texts.n),
               "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept]}
        yield out | ({"kept_text": [k.decode("utf-8", "replace") for k in kept]} if with_text else {})


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", with_text: bool = False) -> DataFrame:
    """One row per document: the id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    Removes every byte that lies in a 50-byte string which also starts in a
    document with a smaller id.  NULL texts count as empty; texts under 50
    bytes stay whole; rows with equal ids do not remove from each other; a NULL
    id counts as the largest.  ``with_text`` adds the remaining text, where a
    character cut in two reads as U+FFFD.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    source = source.withColumn("row", F.xxhash64("id", "text"))
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(total // BUCKET_BYTES) + 8
    # All three steps read the same shuffled documents.
    homes = source.withColumn("home", F.pmod("row", F.lit(buckets))).groupBy("home")
    lists = homes.applyInArrow(lambda d: list_anchors(d, buckets), _ddl(_LISTS))
    flags = lists.groupBy("bucket").applyInArrow(find_shared, _ddl(_FLAGS))
    tuples = homes.cogroup(flags.groupBy("home")).applyInArrow(lambda d, f: write_shared(d, f, buckets), _ddl(_PACKED))
    marks = tuples.groupBy("bucket").applyInArrow(lambda t: mark_bucket(t, buckets), _ddl(_MARKS))
    result = pa.schema([("id", pa.int64()), *((c, pa.int64()) for c in ("n_bytes", "n_removed", "n_spans")), ("kept_sha256", pa.string()),
                        *[("kept_text", pa.string())] * with_text])
    cut = lambda d, m: pa.Table.from_batches([pa.record_batch(r, result) for r in strip(d, m, with_text)], result)
    return homes.cogroup(marks.groupBy("home")).applyInArrow(cut, _ddl(result)).withColumnRenamed("id", doc_id)
