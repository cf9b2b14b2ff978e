import math
import random
from fractions import Fraction

import pytest

from seqgrid.operators.stats import describe
from seqgrid.sources.boards import session_boards

TOP = 2 ** 63 - 1
GROUPS = {1: [TOP, TOP - 1, TOP], 2: [1, 2, 4], 3: [-TOP, TOP], 4: [5], 5: [TOP - 3, 7, TOP - 9]}


@pytest.mark.parametrize("bounded", [True, False])
def test_means_and_deviations_of_large_values(spark, bounded):
    df = spark.createDataFrame([(g, v) for g, values in GROUPS.items() for v in values], "g long, v long")
    for r in describe(df, "v", ["g"], bounded=bounded).collect():
        values = GROUPS[r.g]
        mean = Fraction(sum(values), len(values))
        assert r.mean == float(mean)
        if len(values) == 1:
            assert r.stddev is None
        else:
            assert math.isclose(r.stddev, math.sqrt(sum((v - mean) ** 2 for v in values) / (len(values) - 1)), rel_tol=1e-15)


def rounded_root(x: Fraction) -> float:
    """The double nearest to the root of ``x``."""
    near = math.sqrt(x)
    return min((math.nextafter(near, 0), near, math.nextafter(near, math.inf)),
               key=lambda r: abs(Fraction(math.isqrt(int(x * 4 ** 200)), 2 ** 200) - Fraction(r)))


@pytest.mark.parametrize("bounded", [True, False])
def test_deviations_are_rounded_once(spark, bounded):
    draw = random.Random(6)
    groups = {g: [draw.randrange(-10 ** (g % 17), 10 ** (g % 17) + 1) + 10 ** (g % 19) for _ in range(draw.randrange(2, 40))] for g in range(400)}
    groups[400] = [0] * 3000 + [1]
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g long, v long")
    found = {r.g: r.stddev for r in describe(df, "v", ["g"], bounded=bounded).collect()}
    for g, values in groups.items():
        n, mean = len(values), Fraction(sum(values), len(values))
        assert found[g] == rounded_root(sum((v - mean) ** 2 for v in values) / (n - 1))


def test_a_null_first_argument_is_accepted(spark):
    sessions = spark.createDataFrame([(1, [None, "9x9"])], "session_id long, argv array<string>")
    assert session_boards(sessions).first().accepted is True
