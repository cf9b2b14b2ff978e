"""Mixing overlapping sources to target shares by min-cost flow.

Documents are grouped by their pattern: the set of sources that they belong
to.  A small network routes each pattern's words to its sources' quotas; a
pattern's words can be used again at a cost that rises with every use, so
repetition spreads out before it piles up.  Each pattern's flow is then filled
with documents in a seeded random order.  Only one row per pattern reaches
the driver.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqgrid.plans.output import stored

MAX_USES = 3
WEIGHTS = (1, 2, 3)
SLOTS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def by_code_point(source: str | None) -> tuple[bool, str]:
    """Sort key of source names; NULL comes last."""
    return source is None, source or ""


def share_out(sizes: dict, weights: dict, most: float = MAX_USES) -> dict:
    """Targets that add up to all sizes, in proportion to the weights, none above ``most`` times its size."""
    targets, left, open_ = {}, float(sum(sizes.values())), set(sizes)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * unit > most * sizes[s]}
        if not full:
            return targets | {s: weights[s] * unit for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def route(capacity: dict[tuple, int], quotas: dict, uses: int = MAX_USES) -> dict[tuple, int]:
    """Words to take from each pattern so that the quotas fill at the least cost.

    ``capacity`` has the words of each pattern, a tuple of sources.  Use ``k``
    of a pattern's words costs ``k`` each.  Successive shortest paths: each
    path starts at a pattern's next use and may move earlier words to another
    of their sources.
    """
    flow = defaultdict(int)  # (pattern, source) -> words
    used, open_ = dict.fromkeys(capacity, 0), dict(quotas)
    members = defaultdict(list)
    for pattern in capacity:
        for source in pattern:
            members[source].append(pattern)
    next_use = [(0, i, p) for i, p in enumerate(sorted(capacity, key=str)) if capacity[p]]
    heapq.heapify(next_use)
    while next_use:
        use, i, start = heapq.heappop(next_use)
        room = capacity[start] * (use + 1) - used[start]
        while room:
            # Moving words between sources is free, so any path to an open quota is a cheapest one.
            came, queue, end = {start: start}, [start], start
            for node in queue:
                if node in quotas:
                    if open_[node] > 0:
                        end = node
                        break
                    near = [p for p in members[node] if flow[p, node]]
                else:
                    near = node
                for other in near:
                    if other not in came:
                        came[other] = node
                        queue.append(other)
            if end == start:
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            path.reverse()
            back = [flow[path[k + 1], path[k]] for k in range(1, len(path) - 1, 2)]
            amount = min([room, open_[end], *back])
            for k in range(0, len(path) - 1, 2):
                flow[path[k], path[k + 1]] += amount
                if k:
                    flow[path[k], path[k - 1]] -= amount
            used[start] += amount
            open_[end] -= amount
            room -= amount
        if not room and use + 1 < uses:
            heapq.heappush(next_use, (use + 1, i, start))
    return used


def mix(docs: DataFrame, sources: Column, seed: int = 1, uses: int = MAX_USES, doc_id: str = "doc_id",
        text: str = "text") -> DataFrame:
    """One row per document: the id, ``size`` in words, ``source_size`` and ``target`` (sums over its sources)
    and ``taken``, the words that the mix takes, repeats counted.

    ``sources`` is an array with the names of a document's sources.  Sources
    in code point order, NULL last, weigh 1, 2, 3, repeating, and share the
    size of all documents; none gets more than ``uses`` times its own.  A
    pattern's last document is cut so that flows are met exactly.  NULL and
    empty texts have no words and are never taken.  The order is drawn from
    the seed, id and size, so reruns agree and repeated rows are alike.
    """
    draw = F.xxhash64(F.lit(seed), F.col(doc_id), n_words(F.col(text)))
    sized = stored(docs.select(F.col(doc_id).alias("id"), F.array_sort(F.array_distinct(sources)).alias("pattern"),
                               n_words(F.col(text)).alias("size"), draw.alias("draw")), "document-sizes")
    capacity = {tuple(r.pattern): r.size for r in sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    sizes = defaultdict(int)
    for pattern, size in capacity.items():
        for source in pattern:
            sizes[source] += size
    weights = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(sorted(sizes, key=by_code_point))}
    total = sum(capacity.values())
    targets = share_out(sizes, weights, uses) if total else dict.fromkeys(sizes, 0.0)
    used = route(capacity, {s: round(t) for s, t in targets.items()}, uses)
    rows = [(list(p), sum(sizes[s] for s in p), float(sum(targets[s] for s in p)),
             used[p] // max(1, size), used[p] % max(1, size)) for p, size in capacity.items()]
    plan = docs.sparkSession.createDataFrame(
        rows, "pattern array<string>, source_size long, target double, rounds long, rest long")
    return select_documents(sized, plan).select(F.col("id").alias(doc_id), "size", "source_size", "target", "taken")


def select_documents(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``taken`` per document: every document ``rounds`` times, then documents in drawn order until ``rest`` is met.

    The order is cut into slots of equal hash ranges.  Sums per slot show in
    which slot a pattern's rest runs out, and only that slot's documents are
    put in order.
    """
    slot = F.pmod(F.shiftright("draw", 20), F.lit(SLOTS))
    key = F.coalesce(F.to_json(F.struct("pattern"), {"ignoreNullFields": "false"}), F.lit(""))
    sized = sized.withColumn("slot", slot).withColumn("key", key)
    plan = plan.withColumn("key", key).drop("pattern")
    before = F.sum("words").over(Window.partitionBy("key").orderBy("slot")) - F.col("words")
    last = (sized.groupBy("key", "slot").agg(F.sum("size").alias("words")).withColumn("before", before)
            .join(F.broadcast(plan.select("key", "rest")), "key").where("before < rest")
            .groupBy("key").agg(F.max(F.struct("slot", "before")).alias("last")))
    cuts = stored(plan.join(last, "key", "left"), "mix-cuts")  # one row per pattern
    docs = sized.join(F.broadcast(cuts), "key")
    inside = docs.where("slot = last.slot")
    order = Window.partitionBy("key").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("size").over(order), F.lit(0)) + F.col("last.before")
    partly = inside.withColumn("extra", F.greatest(F.lit(0), F.least("size", F.col("rest") - earlier)))
    others = docs.where("NOT (slot <=> last.slot)").withColumn(
        "extra", F.when(F.col("slot") < F.col("last.slot"), F.col("size")).otherwise(0))
    return others.unionByName(partly).withColumn("taken", F.col("size") * F.col("rounds") + F.col("extra"))


def mixed_documents(docs: DataFrame, sources: Column, seed: int = 1, uses: int = MAX_USES, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """The documents of a mix, each as often as it is taken; all columns unchanged.

    Texts stay whole.  Where the mix takes a part of a document, the document
    comes in whole if that is nearer to the target than leaving it out.
    """
    copies = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    taken = (mix(docs, sources, seed, uses, doc_id, text).where("2 * taken >= size AND size > 0")
             .select(F.col(doc_id).alias("id"), copies.alias("copies")).dropDuplicates(["id"]))
    # The document travels as one struct, so its columns may have any names.
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    return (rows.join(taken, F.col("row")[doc_id] == F.col("id"))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
