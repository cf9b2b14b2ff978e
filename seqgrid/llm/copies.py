"""Exact duplicates by digest, with frequent digests split off.

A few texts can make up a large share of a crawl.  A sketch of frequent items
(Misra-Gries counters, merged over all tasks) names the candidates; one exact
aggregate confirms their counts and winners, and that small table is broadcast,
so their rows never meet in one task.  All other digests take an ordinary
shuffle.  Everything runs in built-in functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqgrid.plans.output import stored

# At most so many digests are broadcast.
FREQUENT = 1000
# The sketch finds every digest that holds more than about 3.5 / COUNTERS of all rows.
COUNTERS = 8192


def folded(text: Column) -> Column:
    """The text with A-Z in lower case and all other characters as they are; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return (F.when(ascii_only, F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def mark_groups(keys: DataFrame, row_id: str, digest: str) -> DataFrame:
    """Adds ``keep_id``, the largest ``row_id`` with the same digest, and ``group_size``.

    ``keys`` is read several times, so pass a stored table of narrow rows.
    Rows that repeat an id share its verdict and count in ``group_size``.
    """
    frequent = (keys.agg(F.expr(f"approx_top_k(xxhash64({digest}), {FREQUENT}, {COUNTERS})").alias("top"))
                .select(F.explode("top.item").alias("_key")))
    group = (F.max(row_id).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # An item seen once or twice needs no broadcast; its group takes the other way.
    winners = stored(keys.join(F.broadcast(frequent), F.xxhash64(digest) == F.col("_key"), "left_semi")
                     .groupBy(digest).agg(*group).where("group_size > 2"), "frequent-digests")
    split = keys.join(F.broadcast(winners), digest, "left")
    alike = Window.partitionBy(digest)
    rare = (split.where("group_size IS NULL")
            .withColumn("keep_id", F.max(row_id).over(alike))
            .withColumn("group_size", F.count(F.lit(1)).over(alike)))
    return split.where("group_size IS NOT NULL").unionByName(rare)


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they match after lower-casing A-Z; the largest id of
    equal texts stays.  NULL and empty texts are equal.  An empty table gives
    an empty result; other columns of ``docs`` are ignored.
    """
    keys = stored(docs.select(doc_id, F.unhex(F.sha2(folded(F.col(text)), 256)).alias("_digest")), "text-digests")
    return mark_groups(keys, doc_id, "_digest").select(
        doc_id, "keep_id", "group_size", F.col(doc_id).eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"))


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows whose equal text stays under a larger id; all columns unchanged."""
    losers = exact_copies(docs, doc_id, text).where("NOT kept").select(doc_id)
    return docs.join(losers, doc_id, "left_anti").select(docs.columns)
