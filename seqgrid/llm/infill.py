"""Fill-in-middle: texts cut in three and put in another order, so that a model learns to fill a gap.

Cuts are chosen by units (lines or characters) and made on bytes.  The two
counts differ only where characters take several bytes, so an index keeps just
those characters: where they are and how many bytes they take beyond one.
Everything between them is plain arithmetic, and an ASCII text has no index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqgrid.llm.text import Texts, blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class WideCharacters:
    """Where characters of several bytes lie in UTF-8 data, to turn byte offsets into code points and back."""

    def __init__(self, data: np.ndarray):
        self.byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.byte]
        extra = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(extra)])
        self.point = self.byte - self.excess[:-1]

    def to_points(self, offsets: np.ndarray) -> np.ndarray:
        """How many code points begin before each byte offset; offsets lie between characters."""
        return offsets - self.excess[np.searchsorted(self.byte, offsets)]

    def to_bytes(self, points: np.ndarray) -> np.ndarray:
        """The byte offset at which each code point begins."""
        return points + self.excess[np.searchsorted(self.point, points)]


def _cuts(texts: Texts, wide: WideCharacters, unit: str, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Units per text, and the byte offsets after the smaller and the larger drawn number of units."""
    first, last = texts.offsets[:-1], texts.offsets[1:]
    if unit == "character":
        start = wide.to_points(first)
        n = wide.to_points(last) - start
        taken = np.sort(draws % (n + 1)[:, None], axis=1)
        return n, wide.to_bytes(start[:, None] + taken)
    breaks = np.flatnonzero(texts.data == 10)
    before = np.searchsorted(breaks, first)
    n = np.searchsorted(breaks, last) - before
    filled = last > first
    open_end = filled.copy()
    open_end[filled] = texts.data[last[filled] - 1] != 10
    n = n + open_end
    taken = np.sort(draws % (n + 1)[:, None], axis=1)
    inner = np.append(breaks, 0)[np.minimum(before[:, None] + np.maximum(taken, 1) - 1, len(breaks))] + 1
    return n, np.where(taken == 0, first[:, None], np.where(taken == n[:, None], last[:, None], inner))


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", unit: str = "line", seed: int = 7,
                   share: int = 100, suffix_first: int = 50) -> DataFrame:
    """One row per document: the id, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``unit`` is ``line`` (with its line feed) or ``character``.  ``share`` percent
    of the documents are transformed, ``suffix_first`` percent of these into
    suffix, prefix, middle (``spm``), the others into prefix, suffix, middle
    (``psm``).  Choices depend on ``seed`` and the id alone, so repeated ids are
    cut alike.  Texts that are empty or contain a marker stay ``plain`` and have
    no cuts; NULL counts as empty.  An empty table gives an empty result; other
    columns are ignored.  A text is held whole in one task, a few times its size.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unknown unit {unit!r}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256)
    draws = F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])
    kind = dict(docs.dtypes)[doc_id]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            column = block.column("text").fill_null("")
            texts = Texts(column)
            wide = WideCharacters(texts.data)
            drawn = block.column("draws").flatten().to_numpy(zero_copy_only=False).reshape(-1, 4)
            n, cuts = _cuts(texts, wide, unit, drawn[:, :2])
            plain = (np.diff(texts.offsets) == 0) | (drawn[:, 2] % 100 >= share)
            for marker in (PREFIX, SUFFIX, MIDDLE):
                plain |= pc.match_substring(column, marker).to_numpy(zero_copy_only=False)
            spm = drawn[:, 3] % 100 < suffix_first
            points = wide.to_points(np.column_stack([texts.offsets[:-1], cuts]))
            data, out = texts.data.tobytes(), []
            p, s, m = (x.encode() for x in (PREFIX, SUFFIX, MIDDLE))
            for a, b, (x, y), same, late in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), cuts.tolist(),
                                                plain.tolist(), spm.tolist()):
                if same:
                    out.append(data[a:b])
                elif late:
                    out.append(b"".join((s, data[y:b], p, data[a:x], m, data[x:y])))
                else:
                    out.append(b"".join((p, data[a:x], s, data[y:b], m, data[x:y])))
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(n, pa.int64()), pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm"))),
                 pa.array(points[:, 1] - points[:, 0], pa.int64(), mask=plain),
                 pa.array(points[:, 2] - points[:, 1], pa.int64(), mask=plain), pa.array(out, pa.binary()).cast(pa.string())],
                names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), draws.alias("draws"))
    return (source.mapInArrow(run, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
            .withColumnRenamed("id", doc_id))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``.

    No part of a transformed text holds a marker, so the markers split it exactly.
    """
    part = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
