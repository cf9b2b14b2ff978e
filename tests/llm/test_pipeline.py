"""The stages from raw documents to token ids, on a small table whose fate is known."""

import random

import corpus_pipeline
import sentencepiece
from pyspark.sql import functions as F

from seqgrid.llm import queries

EXTRA = ["id", "row", "kept", "size", "taken", "copies", "_copy", "bag_id"]


def write(spark, folder, made):
    table = spark.createDataFrame(made, "doc_id long, text string, lang string, source string, n_chars long")
    table.select("*", *[F.col("doc_id").alias(c) for c in EXTRA]).write.parquet(f"{folder}/documents.parquet")


def test_stages_drop_bad_and_repeated_documents_and_encode_the_others(spark, tmp_path):
    draw = random.Random(6)
    words = "the of and to in is was for that with as his on be at by had not are but from or have an they which".split()
    text = {i: " ".join(draw.choices(words, k=120)) for i in range(12)}
    text[20] = text[3].capitalize()  # an equal text under a larger id stays
    text[21] = text[5] + " indeed"  # a near copy: the smaller id stays
    text |= {30: "too short", 31: None, 32: "", 33: "again and again " * 40}
    write(spark, tmp_path, [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in text.items()])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left, kept = docs, {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
        kept[name] = {r.doc_id for r in left.select("doc_id").collect()}
    rules = set(range(12)) | {20, 21}
    assert kept == {"quality rules": rules, "exact copies": rules - {3}, "near copies": rules - {3, 21}}
    model = sentencepiece.SentencePieceProcessor(model_file=str(queries.tokenizer_folder() / queries.PIECES))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} <= rules - {3, 21}
    assert all(r.n_tokens == len(model.encode(text[r.doc_id])) for r in found)


def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    write(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
