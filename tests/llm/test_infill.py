"""Fill-in-middle against a plain version that cuts lists of lines or characters."""

import hashlib
import re

import numpy as np
import pytest

from seqgrid.llm import infill
from pyspark.sql import functions as F

TEXTS = [None, "", "\n", "\n\n\n", "one line", "a\nb\nc", "é\n…ü\n\n😀 end\n", "x\r\ny\vz\n", "has <M> inside\nand more\n", "<P", "<S\n>\n",
         "ä\n" * 5000, "no break " * 5000, "a\nb\nc", "\0\n\0"]


def plain_version(doc_id, text, unit, share, suffix_first):
    text = text or ""
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    units = list(text) if unit == "character" else re.findall(r"[^\n]*\n|[^\n]+", text)
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= share:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit, share", [("line", 100), ("character", 60)])
def test_outputs_equal_the_plain_version_and_restore_the_text(spark, unit, share):
    rows = [(i, TEXTS[i % len(TEXTS)], "extra") for i in range(len(TEXTS) * 6)] + [(3, TEXTS[3], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    made = infill.fill_in_middle(docs, unit=unit, share=share)
    found = made.withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    expected = [plain_version(i, t, unit, share, 50) for i, t, _ in rows]
    assert sorted(map(repr, (tuple(r)[:6] for r in found))) == sorted(map(repr, expected))
    assert all(r.back == (TEXTS[r.doc_id % len(TEXTS)] or "") for r in found)
    assert infill.fill_in_middle(docs.where("false")).isEmpty()


def test_index_holds_wide_characters_only_and_converts_both_ways():
    text = "ab é… c😀d" * 3
    wide = infill.WideCharacters(np.frombuffer(text.encode(), np.uint8))
    starts = np.array([len(text[:k].encode()) for k in range(len(text) + 1)])
    assert len(wide.byte) == 9
    assert wide.to_bytes(np.arange(len(text) + 1)).tolist() == starts.tolist()
    assert wide.to_points(starts).tolist() == list(range(len(text) + 1))
