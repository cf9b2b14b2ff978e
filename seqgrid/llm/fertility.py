"""Quality rules on how well public tokenizer vocabularies fit a text.

A text of its language takes few tokens per character, hardly any byte
fallback, and spreads its tokens widely; markup debris, shouting, symbol noise
and endless repetition do not.  Each vocabulary measures three figures:
characters per token, the share of tokens that stand for a single byte of a
longer character, and the entropy of the tokens against the most that the
text's length allows.  A language's own figures set its bands: the quartiles
of all its documents, widened by a multiple of their distance.

Every word is encoded as it would be after a space.  A block of texts encodes
each distinct word once, so a frequent word costs one lookup.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqgrid.llm.text import Texts, blocks, byte_set, mix, window_hashes
from seqgrid.plans.output import stored

VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FIGURES = ("chars_per_token", "byte_share", "entropy")
# The distance between quartiles counts as this much at least, so that a small or uniform language keeps a band.
LEAST_SPREAD = {"chars_per_token": 0.1, "byte_share": 0.02, "entropy": 0.03}
WIDTH = 3.0
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
_SYMBOLS = byte_set(b"#*$%&|<>")
# How the published rank files split a text before merging bytes.
RANK_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoder(name: str, content: bytes):
    """A function from words to lists of token ids, and the ids that stand for one byte of a longer character."""
    if name.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        single = [i for i in range(model.get_piece_size()) if model.is_byte(i)]
        return lambda words: model.encode(words, num_threads=1), single
    import tiktoken
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    model = tiktoken.Encoding(name, pat_str=RANK_SPLIT, mergeable_ranks=ranks, special_tokens={})
    single = [i for token, i in ranks.items() if len(token) == 1 and token[0] >= 128]
    return lambda words: [model.encode_ordinary(" " + w) for w in words], single


def base_figures(texts: Texts) -> dict[str, np.ndarray]:
    """Counts per text; words of repeated three-word windows include the first occurrence."""
    doc, start, end = texts.words
    count = lambda of: np.bincount(of, minlength=texts.n).astype(np.int64)
    letters = (texts.data & 0xC0) != 0x80
    letters &= ~byte_set(b" \t\n\v\f\r")[texts.data]
    line_doc, line_start, line_end = texts.lines
    with_word = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_doc = line_doc[with_word]
    line = texts.hashes(line_start[with_word], line_end[with_word]) ^ mix(line_doc.astype(np.uint64))
    distinct = np.unique(line, return_index=True)[1]
    window, at = window_hashes(doc, texts.hashes(start, end), 3)
    _, which, times = np.unique(window ^ mix(doc[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    repeated = np.zeros(len(doc), bool)
    for k in range(3):
        repeated[again + k] = True
    return {"n_words": count(doc), "word_chars": texts.totals(letters), "n_symbols": texts.totals(_SYMBOLS[texts.data]),
            "n_dup_lines": count(line_doc) - count(line_doc[distinct]), "n_repeat_words": count(doc[repeated])}


def token_figures(texts: Texts, chars: np.ndarray, vocabulary) -> dict[str, np.ndarray]:
    """The three figures of each text under one vocabulary; NaN for a text without words."""
    encode, single = vocabulary
    doc, start, end = texts.words
    _, first, which = np.unique(texts.hashes(start, end), return_index=True, return_inverse=True)
    ids = encode(texts.strings(start[first], end[first]))
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter((i for word in ids for i in word), np.int64, int(sizes.sum()))
    begins = np.cumsum(sizes) - sizes
    per_word = sizes[which]
    token_doc = np.repeat(doc, per_word)
    inner = np.arange(len(token_doc)) - np.repeat(np.cumsum(per_word) - per_word, per_word)
    tokens = flat[np.repeat(begins[which], per_word) + inner]
    total = np.bincount(token_doc, minlength=texts.n)
    alone = np.bincount(token_doc, weights=np.isin(tokens, single), minlength=texts.n)
    pairs, times = np.unique(token_doc << 20 | tokens, return_counts=True)
    weighted = np.bincount(pairs >> 20, weights=times * np.log2(times), minlength=texts.n)
    with np.errstate(divide="ignore", invalid="ignore"):
        bits = np.log2(total)
        return {"chars_per_token": chars / total, "byte_share": alone / total,
                "entropy": np.where(total > 1, (bits - weighted / total) / bits, np.where(total == 1, 1.0, np.nan))}


def measure(docs: DataFrame, vocabularies: dict[str, bytes], keep: list[str], text: str = "text") -> DataFrame:
    """One row per document: ``row`` (a struct of the ``keep`` columns), the base counts, and the figures of
    vocabulary ``i`` as ``figure_i``.  No shuffle."""
    names = [f"{f}_{i}" for i in range(len(vocabularies)) for f in FIGURES]
    source = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
    schema = T.StructType([source.schema["row"], *(T.StructField(n, T.LongType()) for n in BASE),
                           *(T.StructField(n, T.DoubleType()) for n in names)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = [encoder(*v) for v in vocabularies.items()]
        for block in blocks(batches):
            texts = Texts(block.column("text"))
            base = base_figures(texts)
            figures = [token_figures(texts, base["word_chars"], v) for v in loaded]
            columns = [*base.values(), *(f[name] for f in figures for name in FIGURES)]
            yield pa.RecordBatch.from_arrays([block.column("row"), *map(pa.array, columns)], names=schema.names)

    return source.mapInArrow(run, schema)


def bands(measured: DataFrame, by: Column, n_vocabularies: int, width: float = WIDTH) -> DataFrame:
    """The lowest and highest accepted value of each figure, one row per value of ``by``.

    Quartiles are exact over figures rounded to three digits, so each group
    keeps a small table of counts and partial results merge in any order.
    """
    columns = []
    for i in range(n_vocabularies):
        for f in FIGURES:
            value = F.when(F.isnan(f"{f}_{i}"), None).otherwise(F.round(f"{f}_{i}", 3))
            columns.append(F.percentile(value, [0.25, 0.75]).alias(f"{f}_{i}"))
    out = measured.groupBy(by.alias("band")).agg(*columns)
    for i in range(n_vocabularies):
        for f in FIGURES:
            low, high = F.col(f"{f}_{i}")[0], F.col(f"{f}_{i}")[1]
            slack = width * F.greatest(high - low, F.lit(LEAST_SPREAD[f]))
            out = out.withColumn(f"{f}_{i}", F.struct((low - slack).alias("low"), (high + slack).alias("high")))
    return out.select("band", F.struct(*[c for c in out.columns if c != "band"]).alias("limits"))


def judge(docs: DataFrame, vocabularies: dict[str, bytes], keep: list[str], language: str = "lang",
          width: float = WIDTH) -> DataFrame:
    """Each document as ``row`` with its counts and figures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    repeated three-word windows.  ``kept``: passes these and lies within every
    band of its language.  NULL languages form one language of their own; NULL
    and empty texts have no words and fail; repeated rows are judged alike.
    The figures are stored once, for the bands and the verdict.
    """
    carried = list(dict.fromkeys([*keep, language]))
    measured = stored(measure(docs, vocabularies, carried), "token-figures")
    by = F.coalesce(F.col("row")[language].cast("string"), F.lit(""))
    limits = bands(measured, by, len(vocabularies), width)
    joined = measured.withColumn("band", by).join(F.broadcast(limits), "band", "left")  # one row per language
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    inside = F.lit(True)
    for i in range(len(vocabularies)):
        for f in FIGURES:
            inside &= F.col(f"{f}_{i}").between(F.col("limits")[f"{f}_{i}"]["low"], F.col("limits")[f"{f}_{i}"]["high"])
    return (joined.withColumn("row", F.struct(*[F.col("row")[c].alias(c) for c in keep]))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & F.coalesce(inside, F.lit(False))).drop("band", "limits"))


def read_vocabularies(folder: str, names: tuple[str, ...] = VOCABULARIES) -> dict[str, bytes]:
    """The vocabulary files' contents, which travel to the executors with the job."""
    return {n: (Path(folder) / n).read_bytes() for n in names}
