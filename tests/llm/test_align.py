"""Token alignment against a plain version that compares the byte ranges of all tokens."""

import hashlib
import random
from collections import Counter

from seqgrid.llm import align, pieces, queries

TEXTS = [None, "", " ", "word", "two  words\n", "Überraschung: 😀 naïve…", "a▁b has the piece's own space sign", "<|endoftext|> and <s> are text",
         "\0\x01\r\n\t", "x" * 3000, "日本語のテキスト 12345 don't", "word"]


def plain_version(texts, first, second):
    """Per text: figures and the links as pairs of ids."""
    names = first.spelled.to_pylist()
    out = []
    for t in texts:
        a = [(i, names[i]) for i in first.library.encode_ordinary(" " + (t or ""))]
        b = [(i, second.decoded[i]) for i in second.library.encode(t or "")]
        whole = (" " + (t or "")).encode()
        if not t or any(b"".join(s for _, s in side) != whole for side in (a, b)):
            out.append(((0, 0, 0, 0, ""), []))
            continue
        spans = []
        for side in (a, b):
            at, found = 0, []
            for i, s in side:
                found.append((i, at, at := at + len(s)))
            spans.append(found)
        links = [(i, j) for i, x, y in spans[0] for j, u, v in spans[1] if max(x, u) < min(y, v)]
        groups, start = [], 0
        for end in sorted({y for *_, y in spans[0]} & {y for *_, y in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, x, _ in side if start <= x < end) for side in spans))
            start = end
        out.append(((len(a), len(b), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest()), links))
    return out


def test_alignment_equals_a_comparison_of_all_token_ranges(spark, monkeypatch):
    draw, folder = random.Random(2), queries.tokenizer_folder()
    texts = TEXTS + ["".join(draw.choices(["the ", "token", "izer", "é", " ", "\n", "qz", "7", "-", "Ω"], k=draw.randrange(60))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, total int").repartition(3)
    found = {r.doc_id: r for r in align.align_documents(docs, folder / queries.BYTE_LEVEL, folder / queries.PIECES).collect()}
    plain = plain_version(texts, align.load((folder / queries.BYTE_LEVEL).read_text()), pieces.load((folder / queries.PIECES).read_bytes()))
    counts = Counter(p for _, links in plain for p in set(links))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    assert len(found) == len(texts)
    for i, (figures, links) in enumerate(plain):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == figures, texts[i]
        assert r.count_sum == sum(counts[p] for p in links) and r.n_best == sum(counts[p] == best[p[0]] for p in links)
    assert align.align_documents(docs.where("false"), folder / queries.BYTE_LEVEL, folder / queries.PIECES).isEmpty()


def test_byte_level_ids_equal_the_tokenizer_file():
    from tokenizers import Tokenizer
    path = queries.tokenizer_folder() / queries.BYTE_LEVEL
    library = Tokenizer.from_file(str(path))
    library.encode_special_tokens = True
    texts = [" " + (t or "") for t in TEXTS]
    ids, bounds = align.load(path.read_text()).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library.encode(t, add_special_tokens=False).ids for t in texts]
