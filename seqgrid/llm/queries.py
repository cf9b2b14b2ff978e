"""Jobs over the tables ``documents``, ``labels`` and ``pages`` of a folder, with production settings.

Each takes the session and the folder, works on whole tables and whole texts,
and returns one row per document or page.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqgrid.llm import align, copies, fertility, infill, mixing, near, overlap, pieces, quality, repeats, toxicity, warc
from seqgrid.session import run_dir

PIECES = "piece_bpe_32k.model"
BYTE_LEVEL = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_folder(folder: str | None = None) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"])


def token_quality(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Which documents pass the quality rules on words, repetition and tokenizer fit."""
    vocabularies = fertility.read_vocabularies(str(tokenizer_folder(tokenizers)))
    judged = fertility.judge(table(spark, folder, "documents"), vocabularies, ["doc_id"])
    return judged.select("row.doc_id", *[c for c in judged.columns if c != "row"])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-byte strings of earlier documents."""
    return repeats.remove_repeats(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix(table(spark, folder, "documents"), F.array("source"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of equal documents stays."""
    return copies.exact_copies(table(spark, folder, "documents"))


def _held_out(folds: int, fold: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == fold


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learnt from four fifths of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.train(docs, labels.where(~_held_out(5, 0)))
    return quality.score(docs, model).withColumn("held_out", _held_out(5, 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from three quarters of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(~_held_out(4, 2)))
    return quality.score(docs, model).withColumn("held_out", _held_out(4, 2))


def token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    model = (tokenizer_folder(tokenizers) / PIECES).read_bytes()
    return pieces.encode_documents(table(spark, folder, "documents"), model, with_ids=False)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and list what the archives hold."""
    archives = run_dir(spark, "warc")
    warc.write_archives(table(spark, folder, "pages"), archives)
    return warc.page_index(spark, archives)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share most of their five-word shingles."""
    return near.near_duplicates(table(spark, folder, "documents"))


def filled_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut at line ends for fill-in-middle training, with digests of the output and of what it restores to."""
    made = infill.fill_in_middle(table(spark, folder, "documents"))
    back = infill.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(back, 256).alias("restored_sha256"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual their pairs are in the corpus."""
    names = tokenizer_folder(tokenizers)
    return align.align_documents(table(spark, folder, "documents"), names / BYTE_LEVEL, names / PIECES)


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that have nine tenths of their three-word shingles in common."""
    return overlap.overlapping(table(spark, folder, "documents"))
