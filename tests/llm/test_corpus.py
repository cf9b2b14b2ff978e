"""Each operator against a plain version of its rule, on small made-up tables with odd rows."""

import hashlib
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seqgrid.llm import chat, copies, fertility, mixing, near, pieces, quality, queries, repeats, toxicity, warc
from seqgrid.session import run_dir

WORDS = ["alpha", "béta", "gam", "de\0lta", "x", "in the", "…", "Über", "zeta", "omega"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    docs = [" ".join(draw.choices(WORDS, k=draw.choice([0, 3, 12, 60, 150]))) for _ in range(40)]
    docs += [a[:len(a) // 2] + b[len(b) // 3:] for a, b in zip(docs, docs[7:])]
    docs += ["ab" * 300, "ab" * 200, "a" * 49, "a" * 50, None, "", "   ", docs[3].upper(), docs[4], docs[4]]
    return list(enumerate(docs))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with an extra column whose name an operator might use itself."""
    return spark.createDataFrame([(i, t, i) for i, t in texts], "doc_id long, text string, size long")


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_repeats_match_a_scan_of_all_windows(docs, texts):
    first = {}
    for i, t in texts:
        data = (t or "").encode()
        for s in range(len(data) - 49):
            first.setdefault(data[s:s + 50], i)
    expected = []
    for i, t in texts:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 49):
            if first[data[s:s + 50]] < i:
                gone[s:s + 50] = b"\1" * 50
        spans = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        kept = bytes(c for c, g in zip(data, gone) if not g)
        expected.append((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    assert rows(repeats.remove_repeats(docs)) == expected


def test_exact_copies_keep_the_largest_id(docs, texts):
    fold = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    groups = {}
    for i, t in texts:
        groups.setdefault(fold(t), []).append(i)
    expected = sorted((i, max(g), len(g), i == max(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for i in g)
    assert rows(copies.exact_copies(docs)) == expected
    assert copies.without_copies(docs).count() == len(groups)


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(5)
    base = [[f"w{draw.randrange(9999)}" for _ in range(80)] for _ in range(12)]
    made = [(k * 10 + c, [w if draw.random() > 0.012 * c else "new" for w in b]) for k, b in enumerate(base) for c in range(4)]
    bag = {i: Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4)) for i, w in made}
    root = {i: i for i in bag}
    for a, b in combinations(sorted(bag), 2):
        if sum((bag[a] & bag[b]).values()) >= 0.8 * sum((bag[a] | bag[b]).values()):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    odd = [(900, None), (901, ""), (902, "one two"), (903, "one two")]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in made] + odd, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near.near_duplicates(table).collect()}
    assert found == root | {900: 900, 901: 901, 902: 902, 903: 902}


def test_edits_that_only_resemble_their_original_share_its_class(spark):
    original = [f"w{i}" for i in range(300)]
    rows = [(0, " ".join(original))]
    for n in range(1, 81):
        edit = list(original)
        for k in range(6):  # 266 of 326 shingles stay; two edits share far fewer
            edit[(n * 7 + k * 48) % 290 + 5] = f"edit{n}x{k}"
        rows.append((n, " ".join(edit)))
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0}


def test_thousands_of_edits_share_the_class_of_their_original(spark):
    original, draw = [f"w{i}" for i in range(300)], random.Random(1)
    rows = [(0, " ".join(original))]
    for n in range(1, 4001):
        edit = list(original)
        for k in range(6):
            edit[k * 50 + draw.randrange(5, 45)] = f"edit{n}x{k}"
        rows.append((n, " ".join(edit)))
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 4001 and {r.class_id for r in found} == {0}


def test_all_pairs_of_a_bucket_that_are_in_different_classes_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near, "TILE", 16)
    draw = random.Random(4)
    buckets = {1: range(100), 2: range(90, 190), 3: range(300, 305), 4: range(50)}
    root = {i: draw.choice([0, 0, 0, 1, i]) if i > 49 else 0 for i in range(305)}
    words = {i: "a b c d e f g h i j k l m n" if i % 3 else "o p q r s t u v w x y z" for i in root}
    units = near.bags(spark.createDataFrame([*words.items()], "id long, text string"), "id", "text")
    members = spark.createDataFrame([(i, b, len(ids)) for b, ids in buckets.items() for i in ids], "id long, bucket long, n long")
    found = near.open_pairs(members, spark.createDataFrame([*root.items()], "id long, root long"), units, 0.8)
    expected = {p for ids in buckets.values() for p in combinations(ids, 2) if root[p[0]] != root[p[1]]}
    alike = {(a, b) for a, b in expected if words[a] == words[b]}
    got = rows(found)
    assert len(got) == len(set(got)) and alike <= set(got) <= expected


def test_signatures_agree_as_often_as_weights_overlap():
    bags = ["a b c d e f g h i j k l " * 3 + "m n o p q r s t u v", "a b c d e f g h i j k l " * 3 + "q z y x u v"]
    owner, units = near.shingles(near.Texts(pa.array(bags)))
    a, b = (set(units[owner == k].tolist()) for k in (0, 1))
    signed = near.signatures(owner, units, 2, 4000)
    assert abs((signed[0] == signed[1]).mean() - len(a & b) / len(a | b)) < 0.03


def test_mix_meets_targets_and_repeats_itself(docs):
    named = docs.withColumn("source", F.element_at(F.array(F.lit("b"), F.lit(None), F.lit("a")), F.pmod("doc_id", F.lit(3)).cast("int") + 1))
    found = mixing.mix(named, F.array("source"))
    got = found.withColumn("key", F.col("target")).groupBy("key").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r.key - r.taken) <= 1 for r in got)
    assert found.where("taken > 3 * size").isEmpty() and rows(found) == rows(mixing.mix(named, F.array("source")))


def test_mixed_documents_stay_whole_and_come_near_the_targets(spark):
    texts = {i: "\n".join(f"line {i}  of\ttext" for _ in range(i % 7 + 1)) for i in range(60)} | {60: "one\nlong  text\n" * 300}
    source = {i: "c" if i == 60 else "ab"[i % 2] for i in texts}
    table = spark.createDataFrame([(i, t, source[i]) for i, t in texts.items()], "doc_id long, text string, source string")
    size = {i: len(t.split()) for i, t in texts.items()}
    target = {source[r.doc_id]: r.target for r in mixing.mix(table, F.array("source")).collect()}
    found = mixing.mixed_documents(table, F.array("source")).collect()
    assert all(r.text == texts[r.doc_id] for r in found)
    for name, words in target.items():
        largest = max(size[i] for i in texts if source[i] == name)
        assert abs(sum(size[r.doc_id] for r in found if r.source == name) - words) <= largest / 2 + 1


def test_targets_share_all_words_by_weight_up_to_three_times_a_source(spark):
    # Sources in code point order, NULL last, weigh 1, 2, 3 and 1 again: 'B' < 'a' < 'b' < NULL.
    words = {"B": 30, "a": 5, "b": 40, None: 45}
    table = spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(words.items())], "doc_id long, text string, source string")
    found = {r.source_size: (r.target, r.taken) for r in mixing.mix(table, F.array("source")).collect()}
    # 'a' stops at 15 of its 34.3; the other 105 words are shared 1 : 3 : 1.
    assert found == {30: (21.0, 21), 5: (15.0, 15), 40: (63.0, 63), 45: (21.0, 21)}


def test_mixed_documents_may_have_columns_of_any_name(spark):
    table = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("a few words").alias("text"), F.lit("s").alias("source"), *[
        F.col("id").alias(c) for c in ("_id", "_copies", "_copy", "id", "copies", "row", "col", "taken", "size", "a.b")])
    found = mixing.mixed_documents(table, F.array("source"))
    assert found.columns == table.columns and rows(found) == rows(table)


def test_flow_moves_shared_documents_to_the_source_that_needs_them():
    assert mixing.route({("a",): 10, ("a", "b"): 10}, {"a": 10, "b": 10}) == {("a",): 10, ("a", "b"): 10}
    used = mixing.route({("a",): 10, ("b",): 4}, {"a": 5, "b": 12})
    assert used == {("a",): 5, ("b",): 12}


def test_token_ids_equal_the_library(docs, texts):
    model = (queries.tokenizer_folder() / queries.PIECES).read_bytes()
    library = pieces.load(model).library
    found = {r.doc_id: r for r in pieces.encode_documents(docs, model, with_text=True).collect()}
    for i, t in texts:
        assert found[i].ids == library.encode(t or "") and found[i].decoded == library.decode(found[i].ids)


def test_long_words_equal_the_library():
    model = pieces.load((queries.tokenizer_folder() / queries.PIECES).read_bytes())
    draw = random.Random(8)
    for text in ("abcab" * 60000, "é\u4e00x" * 3000, "".join(draw.choices("etaoinshr", k=30000)), "x" * 401 + " y", "A" * 400):
        ids, bounds = model.encode(pa.array([text, "next"]))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == model.library.encode([text, "next"])


def test_a_score_depends_on_its_own_text_alone():
    texts = ["good words here", "", "x", "bad bad bad", "é", "yz"]
    alone = [next(quality.indicators(pa.array([t]))).tolist() for t in texts]
    for order in (range(6), [5, 3, 1, 0, 2, 4], [2, 5, 4, 0, 3, 1]):
        together = quality.indicators(pa.array([texts[i] for i in order]))
        assert [f.tolist() for f in together] == [alone[i] for i in order]


def test_long_turns_read_back():
    # Made-up chat turn that quotes the template's control strings.
    text = "a </turn>\n### user: \\ " * 200_000
    formatted = chat.HEADER + chat.escaped("us:er").replace(":", "\\:") + ": " + chat.escaped(text) + chat.END
    assert list(chat.read_turns(formatted * 2)) == [("us:er", text)] * 2


def test_archives_give_back_every_page(spark):
    long = "é\r\n\r\nWARC/1.1\r\n" * 12000  # made up: a payload that holds record separators and spans chunks
    pages = [(1, None), (2, ""), (3, "x" * 1000), (4, "x" * 1000), (5, "y" * 999), (6, "y" * 999), (7, long), (8, "end\r\n"), (9, long),
             (10, "repeated " * 20000), (10, "repeated " * 20000)]
    folder = run_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame([(i, f"http://a/{i}", h) for i, h in pages], "page_id long, url string, html string"), folder)
    refers = {3: 4, 7: 9}
    expected = [(i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), "revisit" if i in refers else "response", refers.get(i))
                for i, h in pages]
    assert rows(warc.page_index(spark, folder)) == expected


def test_chat_events_fold_and_read_back(spark):
    # Made-up chat turns; the second text quotes the template's own control strings.
    events = [(1, 0, 0, "message", "user", r"\### a: </turn>"), (1, 1, 1, "delta", "assistant", "Hel"), (1, 2, 1, "delta", "assistant", "lo</turn>"),
              (1, 3, 2, "message", "assistant", "old"), (1, 4, 2, "regenerate", "assistant", "new\\"), (2, 0, 0, "message", None, None)]
    table = spark.createDataFrame(events, "conv_id long, seq long, turn long, event string, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_events(table)).collect()}
    turns = "user\n\\### a: </turn>\nassistant\nHello</turn>\nassistant\nnew\\\n"
    assert found[1].n_turns == 3 and found[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(b"Hello</turn>new\\").hexdigest() and found[1].loss_chars == 16
    assert found[2].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest()


def test_base_rules_count_words_lines_and_repeats():
    found = fertility.base_figures(fertility.Texts(pa.array(["a b c a b c\nx #\nx #\n\n", None, "é%"])))
    assert {k: v.tolist() for k, v in found.items()} == {
        "n_words": [10, 0, 1], "word_chars": [10, 0, 2], "n_symbols": [2, 0, 1], "n_dup_lines": [1, 0, 0], "n_repeat_words": [6, 0, 0]}


def test_bands_follow_the_quartiles_of_a_language(spark):
    """Only the text whose figure lies more than three distances from its language's quartiles is turned away."""
    draw = random.Random(8)
    common = "the of and to in is was for that with as his on be at by had not are but from or have an they which one you were all".split()
    texts = {i: " ".join(draw.choices(common, k=80)) for i in range(40)}
    texts[40] = " ".join("".join(draw.choices("qxzjkvw", k=9)) for _ in range(80))
    texts[41] = " ".join(common[:20])
    texts[42] = "one two three " * 30
    table = spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id long, text string, lang string")
    vocabularies = fertility.read_vocabularies(str(queries.tokenizer_folder()))
    found = fertility.judge(table, vocabularies, ["doc_id"]).toPandas().assign(doc_id=lambda t: [r["doc_id"] for r in t.row]).set_index("doc_id")
    inside = np.ones(len(found), bool)
    for i in range(len(vocabularies)):
        for name, least in fertility.LEAST_SPREAD.items():
            value = found[f"{name}_{i}"]
            low, high = np.percentile(value.round(3), [25, 75])
            slack = 3 * max(high - low, least)
            inside &= value.between(low - slack, high + slack).to_numpy()
    assert set(found.index[found.base_failed]) == {41, 42}
    assert (found.kept == (inside & ~found.base_failed)).all()
    assert set(found.index[~found.kept]) == {40, 41, 42}


def test_landmark_similarities_count_shared_sequences():
    def sequences(word):
        found, word = Counter(), "^" + word
        for at in combinations(range(len(word)), 4):
            if at[1:] and at[3] - at[0] < 6:
                found["".join(word[i] for i in at)] += 0.5 ** (at[3] - at[0] - 3)
        return Counter({k: v / max(len(word) - 3, 1) ** 0.5 for k, v in found.items()})

    marks, sentences = ["idiot", "harmless", "of"], ["an id-iott is", "", "harm of less x", "ididiot"]
    words = [["an", "idiott", "is"], [], ["harm", "of", "less", "x"], ["ididiot"]]
    alike = [[sum(v * sequences(m)[k] for w in ws for k, v in sequences(w).items()) for m in marks] for ws in words]
    found = toxicity.Landmarks(marks)
    order = [int(np.argmax(row)) for row in toxicity.Landmarks(marks).of_sentences(marks)[:2]]
    assert np.allclose(found.of_sentences(sentences)[:, order], np.array(alike)[:, :2])


@pytest.mark.parametrize("kind, least", [("quality", 0.97), ("toxic", 0.85)])
def test_classifiers_rank_held_out_documents(spark, data_root, kind, least):
    folder = os.path.join(data_root, "sf0.1")
    score = queries.quality_scores if kind == "quality" else queries.toxicity_scores
    labels = queries.table(spark, folder, "labels").select("doc_id", F.col(kind).alias("label"))
    held = score(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    rank, good = held.score.rank().to_numpy(), held.label.to_numpy() == 1
    area = (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / good.sum() / (~good).sum()
    assert area > least


def test_every_operator_takes_an_empty_table(docs):
    none = docs.where("false").withColumns({"lang": F.lit("en"), "source": F.lit("a")})
    labels = none.select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic"))
    model = (queries.tokenizer_folder() / queries.PIECES).read_bytes()
    vocabularies = fertility.read_vocabularies(str(queries.tokenizer_folder()))
    for found in (repeats.remove_repeats(none), copies.exact_copies(none), near.near_duplicates(none), mixing.mix(none, F.array("source")),
                  pieces.encode_documents(none, model), fertility.judge(none, vocabularies, ["doc_id"]),
                  quality.score(docs.limit(0), quality.train(none, labels)), quality.score(docs.limit(0), toxicity.train(none, labels))):
        assert found.isEmpty()
