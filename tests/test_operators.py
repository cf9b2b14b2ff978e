"""Operators on small rows built here, including odd ones."""

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from seqgrid.operators import sequences as seq
from seqgrid.operators.matrices import transpose
from seqgrid.operators.scan import running
from seqgrid.operators.stats import describe, exact_median
from seqgrid.plans.arrays import power_sum_table
from seqgrid.plans.calculator import evaluate
from seqgrid.plans.matrices import row_lines
from seqgrid.plans.numbers import bit_profile_table, parse_entries
from seqgrid.sources.boards import session_boards
from seqgrid.sources.records import read_matrices, read_sequences

EXAMPLE = "8 4 1 4 -3 2 1 4 0"


def _seq(spark, bodies):
    df = spark.createDataFrame([(i, "p", b) for i, b in enumerate(bodies)], "sub_id long, program string, body string")
    return read_sequences(df, "sub_id", "body", keep=["program"])


def test_read_sequences_tokens_and_quarantine(spark):
    bodies = [EXAMPLE, " 3\t+5\x0b-0\x0c 007 9 ", "4 1 x 1.5", "0 1", "-2 5", None, "", "   ", "abc 1",
              "2 9223372036854775808 -9223372036854775808", "2 1 2 3", "3 １ 0x1F 1e3"]
    values, quarantine = _seq(spark, bodies)
    got = {}
    for r in values.collect():
        got.setdefault(r.sub_id, []).append((r.pos, r.value))
    assert [v for _, v in sorted(got[0])] == [4, 1, 4, -3, 2, 1, 4, 0]
    assert [v for _, v in sorted(got[1])] == [5, 0, 7]
    assert [v for _, v in sorted(got[2])] == [1, None, None, None]
    assert [v for _, v in sorted(got[9])] == [None, -9223372036854775808]
    assert [v for _, v in sorted(got[10])] == [None, 3]
    assert [v for _, v in sorted(got[11])] == [None, None, None]
    assert {r.sub_id for r in quarantine.collect()} == {3, 4, 5, 6, 7, 8}


def test_long_header_generates_missing_values_in_chunks(spark):
    values, _ = _seq(spark, ["200000 1 2"])
    row = values.agg(F.count("*").alias("n"), F.count("value").alias("v"), F.max("pos").alias("m")).first()
    assert (row.n, row.v, row.m) == (200000, 2, 199999)


def test_describe_example_and_extremes(spark):
    values, _ = _seq(spark, [EXAMPLE, "2 2147483647 2147483647", "1 7",
                             "3 9223372036854775807 9223372036854775806 9223372036854775807"])
    for bounded in (True, False):
        rows = {r.sub_id: r for r in describe(values, "value", ["sub_id"], bounded=bounded).collect()}
        assert rows[0].n == 8 and rows[0].mean == 1.625 and rows[0].median == 1.5
        assert round(rows[0].stddev, 3) == 2.446
        assert rows[1].median == 2147483647.0 and rows[1].stddev == 0.0
        assert rows[2].stddev is None and rows[2].median == 7.0
        assert rows[3].median == float(9223372036854775807) and rows[3].mean == float(9223372036854775807)


def test_exact_median_matches_sorting(spark):
    rng = random.Random(7)
    data = [(g, rng.choice([rng.randint(-50, 50), rng.randint(-2**62, 2**62)])) for g in range(4)
            for _ in range(rng.randint(1, 300))]
    df = spark.createDataFrame(data, "g long, v long")
    got = {r.g: r.median for r in exact_median(df, "v", ["g"]).collect()}
    for g in range(4):
        vals = sorted(v for gg, v in data if gg == g)
        n = len(vals)
        want = (vals[(n - 1) // 2] + vals[n // 2]) / 2
        assert math.isclose(got[g], want, rel_tol=1e-15, abs_tol=0.5)


def test_sequence_operators_example(spark):
    values, _ = _seq(spark, [EXAMPLE, "3 5 x 5"])
    freq = sorted((r.value, r.n, r.first_pos) for r in seq.value_counts(values, "value", "pos", ["sub_id"])
                  .where("sub_id = 0").collect())
    assert freq == sorted([(4, 3, 0), (1, 2, 1), (-3, 1, 3), (2, 1, 4), (0, 1, 7)])
    dup = [r.duplicates for r in seq.duplicate_counts(values, "value", ["sub_id"]).where("sub_id = 0")
           .orderBy("pos").collect()]
    assert dup == [2, 1, 2, 0, 0, 1, 2, 0]
    assert [r.duplicates for r in seq.duplicate_counts(values, "value", ["sub_id"], bounded_groups=False)
            .where("sub_id = 1").collect()] == [1, 1]
    par = seq.parity_split(values, "value", ["pos"], ["sub_id"]).where("sub_id = 0").orderBy("parity", "out_pos")
    rows = [(r.parity, r.n, r.value) for r in par.collect()]
    assert rows == [("even", 5, v) for v in [0, 4, 2, 4, 4]] + [("odd", 3, v) for v in [1, -3, 1]]
    srt = [r.value for r in seq.sort_values(values, "value", ["pos"], ["sub_id"]).where("sub_id = 0")
           .orderBy("out_pos").collect()]
    assert srt == [-3, 0, 1, 1, 2, 4, 4, 4]
    lines = {r.sub_id: r.line for r in seq.to_lines(values, "value", [-F.col("pos")], ["sub_id"]).collect()}
    assert lines == {0: "0 4 1 2 -3 4 1 4", 1: "5 NULL 5"}
    rev = seq.reverse_sequence(values, "value", "pos", ["sub_id"]).where("sub_id = 1").orderBy("out_pos")
    assert [r.value for r in rev.collect()] == [5, None, 5]


def test_power_sums_exact_and_overflow(spark):
    values, _ = _seq(spark, [EXAMPLE, "2 4611686018427387904 -4611686018427387904", "1 3037000500"])
    got = {(r.sub_id, r.p): r.total for r in power_sum_table(values, "value", ["sub_id"], 4).collect()}
    assert [got[(0, p)] for p in (1, 2, 3)] == [13, 63, 175]
    assert got[(1, 1)] == 0 and got[(1, 2)] is None
    assert got[(2, 2)] is None and got[(2, 1)] == 3037000500


def test_matrix_transpose_roundtrip(spark):
    df = spark.createDataFrame([(1, "2 3\n1 2 3\n4 5 6"), (2, "2 2 1 x"), (3, "0 3 1"), (4, "2 x 1")],
                               "sub_id long, body string")
    cells, quarantine = read_matrices(df, "sub_id", "body")
    lines = {(r.sub_id, r.row_idx): r.line for r in row_lines(transpose(cells)).collect()}
    assert lines[(1, 0)] == "1 4" and lines[(1, 1)] == "2 5" and lines[(1, 2)] == "3 6"
    assert lines[(2, 0)] == "1 NULL" and lines[(2, 1)] == "NULL NULL"
    assert sorted(transpose(transpose(cells)).collect()) == sorted(cells.collect())
    assert {r.sub_id for r in quarantine.collect()} == {3, 4}
    # Transposing adds no shuffle to that of the reader, which only deals missing values over the tasks.
    plans = [d._jdf.queryExecution().executedPlan().toString() for d in (cells.select("*"), transpose(cells))]
    assert [p.count("Exchange") for p in plans] == [1, 1] and "REPARTITION_BY_NUM" in plans[1]


def test_number_parsing_and_profiles(spark):
    # Made-up typed entries, odd ones included.
    raw = [(1, "binary", " 42 "), (2, "binary", "+8"), (3, "even", "-0"), (4, "even", "12abc"), (5, "even", "4.0"),
           (6, "power", "2 10"), (7, "power", "2"), (8, "power", "2 x"), (9, "even", None), (10, "even", "４"),
           (11, "even", "99999999999999999999")]
    df = spark.createDataFrame(raw, "entry_id long, program string, raw string")
    got = {r.entry_id: (r.ok, r.value, r.exponent) for r in parse_entries(df).collect()}
    assert got[1] == (True, 42, None) and got[2] == (True, 8, None) and got[3] == (True, 0, None)
    assert got[6] == (True, 2, 10)
    assert all(not got[i][0] and got[i][1] is None for i in (4, 5, 7, 8, 9, 10, 11))
    vals = spark.createDataFrame([("p", v) for v in [0, 5, 10, 255, -5]], "program string, value long")
    prof = {r.bit: (r.n, r.ones) for r in bit_profile_table(vals, "value", ["program"], 63).collect()}
    assert all(prof[b] == (4, 2) for b in range(4)) and all(prof[b] == (4, 1) for b in range(4, 8))
    assert prof[62] == (4, 0)


def test_calculator_statuses(spark):
    rows = [(7, 2, 4), (1, 0, 4), (9223372036854775807, 1, 1), (-9223372036854775808, 1, 2), (3, 4, 3),
            (None, 1, 1), (1, 1, 9), (1, 1, None), (4294967296, 4294967296, 3)]
    df = spark.createDataFrame(rows, "a long, b long, op int")
    status, result = evaluate(F.col("a"), F.col("b"), F.col("op"))
    got = [(r.s, r.r) for r in df.select(status.alias("s"), result.alias("r")).collect()]
    assert got == [("ok", 3.5), ("divide_by_zero", None), ("overflow", None), ("overflow", None), ("ok", 12.0),
                   ("missing_operand", None), ("invalid_op", None), ("invalid_op", None), ("overflow", None)]


def test_session_boards_rules(spark):
    argv = [[], None, ["-d", "46x20"], ["-d", "30x15junk"], ["-d", " 40x18"], ["-d", "80X24"], ["-d", "20x"],
            ["--help"], ["-d", "46x20", "-v"], ["-x", "10x10"], ["-d", "0x0"], ["-d", "-5x10"],
            ["-d", "４０x20"], ["-d", "99999999999x5"]]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(argv)], "session_id long, argv array<string>")
    got = {r.session_id: (r.accepted, r.width, r.height) for r in session_boards(df).collect()}
    assert got[0] == got[1] == got[2] == (True, 46, 20) and got[9] == (True, 46, 20)
    assert got[3] == (True, 30, 15) and got[4] == (True, 40, 18)
    assert got[10] == (True, 0, 0) and got[11] == (True, -5, 10)
    for i in (5, 6, 7, 8, 12, 13):
        assert got[i] == (False, None, None)


def test_running_scan_equals_plain_windows(spark):
    rng = random.Random(3)
    data = [(k, t, rng.randint(-5, 5), rng.random() < 0.1) for k in range(3) for t in range(rng.randint(1, 400))]
    df = spark.createDataFrame(data, "k long, t long, v long, r boolean")
    out = running(df, ["k"], ["t"], F.floor(F.col("t") / 16), {
        "s": ("sum", F.col("v")), "m": ("max", F.col("v")), "mb": ("max_before", F.col("v")),
        "g": ("segsum", F.col("v"), F.col("r"))})
    w = Window.partitionBy("k").orderBy("t")
    seg = F.sum(F.col("r").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    want = (df.withColumn("s", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("m", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("mb", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("_seg", seg)
            .withColumn("g", F.sum("v").over(Window.partitionBy("k", "_seg").orderBy("t")
                                             .rowsBetween(Window.unboundedPreceding, 0))).drop("_seg"))
    cols = ["k", "t", "s", "m", "mb", "g"]
    assert sorted(out.select(*cols).collect()) == sorted(want.select(*cols).collect())


def test_point_operators(spark):
    from seqgrid.operators import tracks as T
    moves = spark.createDataFrame([(1, s, dx, dy) for s, (dx, dy) in enumerate(
        [(1, 0), (0, 1), (0, 1), (0, 1), (-1, 0), (0, -1), (1, 0)], start=1)] + [(2, 1, -1, 0)],
        "entity long, step long, dx int, dy int")
    pos = T.running_positions(moves, ["step"], ["entity"], F.floor(F.col("step") / 3))
    got = {(r.entity, r.step): (r.x, r.y) for r in pos.collect()}
    assert got[(1, 7)] == (1, 2) and got[(1, 4)] == (1, 3) and got[(2, 1)] == (-1, 0)
    exits = {r.entity: (r.step, r.x, r.y) for r in T.bounds_exits(pos, ["entity"], width=2, height=3).collect()}
    assert exits == {1: (4, 1, 3), 2: (1, -1, 0)}
    targets = spark.createDataFrame([(1, 10, 1, 2), (1, 11, 1, 2), (1, 12, 5, 5)], "entity long, target_id long, x long, y long")
    matches = sorted((r.step, r.target_id) for r in T.cell_matches(pos, targets, ["entity"]).collect())
    assert matches == [(3, 10), (3, 11), (7, 10), (7, 11)]
    on = T.occupied_filter(pos, targets, ["entity"]).count()
    off = T.occupied_filter(pos, targets, ["entity"], keep=False).count()
    assert on == 2 and on + off == pos.count()
