"""Running (prefix) computations over long ordered groups, split for skew.

A window ``partitionBy(key).orderBy(order)`` puts a whole group in one task.
When one key holds a large share of all rows (an endless session, a hot cell)
that task becomes the job.  ``running`` computes the same prefix results in
two levels instead:

1. rows are cut into buckets of the order (for example ``tick div 65536``);
   each ``(key, bucket)`` gets a local running window, so a hot key is spread
   over as many tasks as it has buckets;
2. one summary row per ``(key, bucket)`` is folded over the buckets of its key
   (a window over the small summary table) and joined back on
   ``(key, bucket)`` as the carry-in of every bucket.

Within a round the local window, the summary aggregate and the join reuse
the hash partitioning on ``(key, bucket)``.  The summary and the main branch
both descend from the round's input, so a chain of rounds should start each
round from stored data (see ``tracks.track``); otherwise every round would
recompute all earlier ones once per branch.

Supported running results (``specs`` maps an output name to one of these):

* ``("sum", col)``: inclusive running sum;
* ``("max", col)``: inclusive running maximum.  With ``struct(order..., v)``
  where ``v`` is NULL-guarded by ``when``, this is "latest non-NULL v";
* ``("max_before", col)``: the same over the rows strictly before;
* ``("segsum", col, reset)``: running sum that restarts at every row where
  ``reset`` is true (the reset row is the first row of its segment).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 1 << 16


def _pref(name: str, part: str) -> str:
    return f"__{part}_{name}"


def running(df: DataFrame, key: list[str], order: list[str], bucket: Column | str,
            specs: dict[str, tuple]) -> DataFrame:
    """Add the running columns of ``specs`` to ``df``; see the module docs.

    ``bucket`` is an expression, or the name of a column of ``df`` holding the
    bucket.  Chained rounds should pass the same column name: the partitioning
    on ``(key, bucket)`` then carries from round to round without a shuffle.
    """
    if isinstance(bucket, str):
        bcol = bucket
    else:
        bcol = "__b"
        df = df.withColumn(bcol, bucket)
    part = [*key, bcol]
    w = Window.partitionBy(*part).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    sort_key = [F.col(c) for c in order]

    local = {}
    for name, spec in specs.items():
        kind, col = spec[0], spec[1]
        if kind == "sum":
            local[_pref(name, "l")] = F.sum(col).over(upto)
        elif kind == "max":
            local[_pref(name, "l")] = F.max(col).over(upto)
        elif kind == "max_before":
            local[_pref(name, "l")] = F.max(col).over(before)
        elif kind == "segsum":
            local[_pref(name, "v")] = col
            local[_pref(name, "r")] = spec[2]
            local[_pref(name, "s")] = F.sum(col).over(upto)
        else:
            raise ValueError(f"unknown running kind {kind!r}")
    df = df.withColumns(local)

    # Segment sums need the sum just before the latest reset: a second window
    # over the first one's output, on the same partitioning and order.
    seg = {}
    for name, spec in specs.items():
        if spec[0] == "segsum":
            v, r, s = (F.col(_pref(name, p)) for p in "vrs")
            seg[_pref(name, "p")] = F.max(F.when(r, F.struct(*sort_key, (s - v).alias("pre")))).over(upto)
    if seg:
        df = df.withColumns(seg)

    aggs = []
    for name, spec in specs.items():
        kind = spec[0]
        if kind == "sum":
            aggs.append(F.sum(spec[1]).alias(_pref(name, "t")))
        elif kind in ("max", "max_before"):
            aggs.append(F.max(spec[1]).alias(_pref(name, "t")))
        else:
            v, r, s = (F.col(_pref(name, p)) for p in "vrs")
            aggs.append(F.sum(v).alias(_pref(name, "t")))
            aggs.append(F.max(F.when(r, F.struct(*sort_key, (s - v).alias("pre"))))["pre"].alias(_pref(name, "lp")))
    summary = df.groupBy(*part).agg(*aggs)

    sw = Window.partitionBy(*key).orderBy(bcol).rowsBetween(Window.unboundedPreceding, -1)
    carry = {}
    for name, spec in specs.items():
        kind = spec[0]
        t = F.col(_pref(name, "t"))
        if kind == "sum":
            carry[_pref(name, "c")] = F.coalesce(F.sum(t).over(sw), F.lit(0))
        elif kind in ("max", "max_before"):
            carry[_pref(name, "c")] = F.max(t).over(sw)
        else:
            carry[_pref(name, "c0")] = F.coalesce(F.sum(t).over(sw), F.lit(0))
    summary = summary.withColumns(carry)
    seg_carry = {}
    for name, spec in specs.items():
        if spec[0] == "segsum":
            c0, lp = F.col(_pref(name, "c0")), F.col(_pref(name, "lp"))
            # Global running sum just before the latest reset of this bucket.
            base = F.when(lp.isNotNull(), F.struct(F.col(bcol).alias("b"), (c0 + lp).alias("base")))
            seg_carry[_pref(name, "bb")] = base
    if seg_carry:
        summary = summary.withColumns(seg_carry)
        prev_base = {}
        for name, spec in specs.items():
            if spec[0] == "segsum":
                last_base = F.max(F.col(_pref(name, "bb"))).over(sw)["base"]
                prev_base[_pref(name, "c")] = F.col(_pref(name, "c0")) - F.coalesce(last_base, F.lit(0))
        summary = summary.withColumns(prev_base)
    summary = summary.select(*part, *[_pref(n, "c") for n in specs])

    df = df.join(summary, part, "inner")
    out = {}
    for name, spec in specs.items():
        kind = spec[0]
        c = F.col(_pref(name, "c"))
        if kind == "sum":
            out[name] = c + F.col(_pref(name, "l"))
        elif kind in ("max", "max_before"):
            out[name] = F.greatest(c, F.col(_pref(name, "l")))
        else:
            s, p = F.col(_pref(name, "s")), F.col(_pref(name, "p"))
            out[name] = F.when(p.isNotNull(), s - p["pre"]).otherwise(c + s)
    df = df.withColumns(out)
    drop = [c for c in df.columns if c.startswith("__")]
    return df.drop(*drop)
