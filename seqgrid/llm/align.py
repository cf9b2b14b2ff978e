"""Two tokenizers aligned on the same text, and how often their tokens meet across a corpus.

A text's tokens of both vocabularies tile the same bytes.  An Arrow join on
token ends lines them up: ends that both have in common close a group, and
between two successive ends of either side lies the overlap of exactly one
pair of tokens, a link.  Every block of texts counts its own pairs first;
Spark adds the blocks' counts and hands each block the sums of its pairs.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqgrid.llm import pieces
from seqgrid.llm.text import Texts, blocks
from seqgrid.plans.output import stored

# How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteTokens:
    """A byte-level vocabulary read from the text of its ``tokenizer.json``."""

    def __init__(self, definition: str):
        import tiktoken
        model, alphabet = json.loads(definition)["model"], byte_alphabet()
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        if any(model["vocab"][m] != 256 + k for k, m in enumerate(merged)):
            raise ValueError("the ids of this vocabulary do not follow the order of its merges")
        ranks = {bytes(map(alphabet.__getitem__, t)): i for t, i in model["vocab"].items()}
        self.library = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.spelled = pa.array(sorted(ranks, key=ranks.get), pa.large_binary())

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and where each text's ids begin and end; strings of special tokens are plain text."""
        found = [self.library.encode_to_numpy(t, disallowed_special=()) for t in texts]
        ids = np.concatenate(found or [np.zeros(0, np.uint32)]).astype(np.int32)
        return ids, np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int64)


@lru_cache(maxsize=2)
def load(definition: str) -> ByteTokens:
    """One set of tables for all tasks of a Python worker."""
    return ByteTokens(definition)


def _spelled_bytes(spelled: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens end to end, and where each token begins and ends."""
    taken = Texts(spelled.take(pa.array(ids)).cast(pa.large_binary()).view(pa.large_string()))
    return taken.data, taken.offsets


def _per_text(bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _digits(ids: np.ndarray, closing: np.ndarray) -> np.ndarray:
    """Decimal ids as rows of characters, each followed by its closing character; unused places are zero."""
    out = np.zeros((len(ids), 7), np.uint8)
    rest, width = ids.copy(), np.searchsorted([10, 100, 1000, 10000, 100000], ids, side="right") + 1
    rows = np.arange(len(ids))
    out[rows, width] = closing
    for k in range(6):
        left = width > k
        out[rows[left], width[left] - 1 - k] = 48 + rest[left] % 10
        rest //= 10
    return out


def align(texts: pa.Array, first: ByteTokens, second: pieces.Pieces) -> dict[str, np.ndarray | list]:
    """Groups and links of one block of texts.

    Per text: ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups_sha256``.
    ``text``, ``a``, ``b``: the two token ids of every link.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    spaced = pc.binary_join_element_wise(pa.scalar("", texts.type), texts, pa.scalar(" ", texts.type))
    given = Texts(spaced)
    sides = []
    valid = np.diff(given.offsets) > 1
    spelled = pa.array(second.decoded, pa.large_binary())
    for (ids, bounds), names in ((first.encode(spaced.to_pylist()), first.spelled), (second.encode(texts), spelled)):
        data, edges = _spelled_bytes(names, ids)
        same = np.diff(edges[bounds]) == np.diff(given.offsets)
        wanted, got = memoryview(given.data), memoryview(data)
        for k in np.flatnonzero(valid):
            valid[k] = same[k] and wanted[given.offsets[k]:given.offsets[k + 1]] == got[edges[bounds[k]]:edges[bounds[k + 1]]]
        sides.append((ids, bounds, np.diff(edges)))
    ends = []
    for k, (ids, bounds, size) in enumerate(sides):
        count = np.diff(bounds)
        kept = np.repeat(valid, count)
        count = np.where(valid, count, 0)
        # Joined bytes are equal on both sides, so an end within the block names a text and a place in it.
        sides[k] = ids[kept], np.concatenate([[0], np.cumsum(count)])
        ends.append(np.cumsum(size[kept]))
    (a_ids, a_bounds), (b_ids, b_bounds) = sides
    table = [pa.table({"end": e, side: np.arange(len(e))}) for side, e in zip("ab", ends)]
    met = table[0].join(table[1], "end", join_type="full outer", use_threads=False).sort_by("end")
    common = pc.is_valid(pc.add(met["a"], met["b"])).to_numpy()
    a, b = (pc.fill_null_backward(met[side]).to_numpy() for side in "ab")
    text = np.repeat(np.arange(len(texts)), np.diff(a_bounds))[a]
    links = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(texts)))])
    # Tokens in the order a1,a2|b1;... : a group's tokens of one side follow those of the other.
    closed = np.flatnonzero(common)
    last_a, last_b = a[closed], b[closed]
    group_a, group_b = np.searchsorted(last_a, np.arange(len(a_ids))), np.searchsorted(last_b, np.arange(len(b_ids)))
    end_a, end_b = np.full(len(a_ids), ord(","), np.uint8), np.full(len(b_ids), ord(","), np.uint8)
    end_a[last_a], end_b[last_b] = ord("|"), ord(";")
    written = np.zeros((len(a_ids) + len(b_ids), 7), np.uint8)
    written[np.arange(len(a_ids)) + np.append(0, last_b + 1)[group_a]] = _digits(a_ids, end_a)
    written[np.arange(len(b_ids)) + last_a[group_b] + 1] = _digits(b_ids, end_b)
    edges = np.concatenate([[0], np.cumsum((written > 0).sum(axis=1))])[a_bounds + b_bounds]
    line = written[written > 0].tobytes()
    return {"n_a": np.diff(a_bounds), "n_b": np.diff(b_bounds), "n_groups": _per_text(links, common), "n_links": np.diff(links),
            "groups_sha256": [hashlib.sha256(line[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(edges[:-1].tolist(), edges[1:].tolist())],
            "text": text, "a": a_ids[a], "b": b_ids[b]}


FIGURES = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


def align_documents(docs: DataFrame, byte_level: str | Path, piece_model: str | Path, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum``, ``groups_sha256``.

    A is the byte-level vocabulary of a ``tokenizer.json``, B a merge-type
    sentencepiece model; both encode the text after a space.  A pair's count is
    the number of documents that hold it linked; ``n_best`` counts a document's
    links whose count is the highest of their A token, ``count_sum`` adds the
    counts of all its links.  ``groups_sha256`` digests the groups as
    ``a1,a2|b1;a3|b2,b3``.

    NULL and empty texts have no tokens, and neither have texts that a
    vocabulary does not spell out exactly: zeros, and an empty digest.  Repeated
    rows count as documents of their own.  An empty table gives an empty result;
    other columns are ignored.  A long text takes about 100 times its size.
    """
    definition, model = Path(byte_level).read_text(encoding="utf-8"), Path(piece_model).read_bytes()
    kind = dict(docs.dtypes)[doc_id]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = load(definition), pieces.load(model)
        for number, block in enumerate(blocks(batches)):
            found = align(block.column("text"), first, second)
            pair = pc.dictionary_encode(pa.array(found["a"].astype(np.int64) << 32 | found["b"]))
            held = (pa.table({"text": found["text"], "slot": pair.indices}).group_by(["text", "slot"], use_threads=False)
                    .aggregate([([], "count_all")]).sort_by([("text", "ascending"), ("slot", "ascending")]))
            documents = held.group_by("slot", use_threads=False).aggregate([([], "count_all")]).sort_by("slot")
            row = {"block": (TaskContext.get().partitionId() << 32) + number, "id": block.column("id"),
                   **{f: pa.array(found[f]) for f in FIGURES}, "held": pa.array(np.bincount(held["text"].to_numpy(), minlength=block.num_rows)),
                   "slot": held["slot"].combine_chunks(), "times": held["count_all"].combine_chunks().cast(pa.int32()),
                   "pair": pair.dictionary, "documents": documents["count_all"].combine_chunks()}
            yield pa.RecordBatch.from_arrays(
                [pa.array([v]) if k == "block" else pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for k, v in row.items()],
                names=list(row))

    items = {"id": kind, **dict.fromkeys(FIGURES, "long"), "groups_sha256": "string", "held": "long", "slot": "int", "times": "int",
             "pair": "long", "documents": "long"}
    schema = "block long, " + ", ".join(f"{name} array<{item}>" for name, item in items.items())
    made = stored(docs.selectExpr(f"`{doc_id}` AS id", f"`{text}` AS text")
                  .mapInArrow(count, schema), "aligned-blocks")
    counted = made.select("block", F.posexplode(F.arrays_zip("pair", "documents")).alias("slot", "_p")).select("block", "slot", "_p.*")
    # A token has at most as many partners as the other vocabulary has pieces.
    same_token = Window.partitionBy(F.shiftright("pair", 32))
    sums = counted.groupBy("pair").agg(F.sum("documents").alias("total"))
    sums = stored(sums.withColumn("best", F.col("total") == F.max("total").over(same_token)), "pair-counts")
    known = counted.join(sums, "pair").select(F.col("block").alias("owner"), "slot", "total", "best")

    def finish(block: pa.Table, known: pa.Table) -> pa.Table:
        row = {c: block.column(c).combine_chunks().flatten() for c in ["id", *FIGURES, "held", "slot", "times"]}
        slot = known["slot"].to_numpy()
        total, best = np.zeros(len(slot), np.int64), np.zeros(len(slot), np.int64)
        total[slot], best[slot] = known["total"].to_numpy(), known["best"].to_numpy()
        at, times = row["slot"].to_numpy(), row["times"].to_numpy().astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(row["held"].to_numpy())])
        return pa.table({"id": row["id"], **{f: row[f] for f in FIGURES[:-1]}, "n_best": _per_text(bounds, best[at] * times),
                         "count_sum": _per_text(bounds, total[at] * times), "groups_sha256": row["groups_sha256"]})

    schema = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    rest = made.drop("pair", "documents")
    return (rest.groupBy("block").cogroup(known.groupBy("owner")).applyInArrow(finish, schema).withColumnRenamed("id", doc_id))
