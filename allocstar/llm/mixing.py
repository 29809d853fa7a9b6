"""Mix overlapping sources to target weights with a minimum-cost flow.

A document may belong to several sources. Documents are summed up by membership
pattern (the set of sources they belong to), and the words of each pattern are routed
to source quotas. Taking a pattern's words a second or third time costs more each
time, so the flow repeats text only where a quota can't be met with new text. Seeded
documents of each pattern then fill the routed amount.

The flow needs one total per pattern. Which documents fill an amount is worked out for all
patterns side by side, from sums over bins of documents.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from allocstar.llm.common import free_names, read_table, stored, word_count

#: Documents of one pattern and size class are dealt over so many bins by a seeded hash.
BINS = 128
MAX_REPEATS = 3


@dataclass
class Arc:
    """A directed arc of the flow network with its remaining capacity; ``back`` is its reverse."""

    head: object
    room: int
    cost: int
    back: "Arc | None" = None


def route(supply: dict[str, int], members: dict[str, list], quotas: dict, repeats: int = MAX_REPEATS) -> dict[str, int]:
    """Words to take from each pattern, repeats counted, so that quotas are met at least cost.

    Patterns without a common source, even through others, don't compete, so each such
    group has a flow of its own. The work follows the overlap of the sources, not their number.
    """
    group = {}  # a source leads to another one of its group; the last one stands for all

    def top(source):
        while group.setdefault(source, source) != source:
            group[source] = source = group[group[source]]
        return source

    for p in supply:
        for source in members[p]:
            group[top(source)] = top(members[p][0])
    together, flow = defaultdict(list), {}
    for p in supply:
        together[top(members[p][0])].append(p)
    for patterns in together.values():
        sources = dict.fromkeys(s for p in patterns for s in members[p])
        flow |= _cheapest_flow({p: supply[p] for p in patterns}, members, {s: quotas[s] for s in sources if s in quotas}, repeats)
    return flow


def _cheapest_flow(supply: dict[str, int], members: dict[str, list], quotas: dict, repeats: int) -> dict[str, int]:
    """Minimum-cost flow by successive shortest augmenting paths over one node per pattern and source."""
    arcs: dict[object, list[Arc]] = defaultdict(list)

    def connect(tail, head, room: int, cost: int) -> Arc:
        there, back = Arc(head, room, cost), Arc(tail, 0, -cost)
        there.back, back.back = back, there
        arcs[tail].append(there)
        arcs[head].append(back)
        return there

    taps = {p: [connect("start", ("pattern", p), size, i * i) for i in range(repeats)] for p, size in supply.items()}
    for p in supply:
        for source in members[p]:
            connect(("pattern", p), ("source", source), repeats * supply[p], 0)
    for source, quota in quotas.items():
        connect(("source", source), "end", quota, 0)

    while True:
        cost, via, queue = {"start": 0}, {}, ["start"]
        while queue:
            following = []
            for node in queue:
                for arc in arcs[node]:
                    if arc.room > 0 and cost[node] + arc.cost < cost.get(arc.head, float("inf")):
                        cost[arc.head], via[arc.head] = cost[node] + arc.cost, arc
                        following.append(arc.head)
            queue = list(dict.fromkeys(following))
        if "end" not in via:
            return {p: sum(tap.back.room for tap in own) for p, own in taps.items()}
        path, node = [], "end"
        while node != "start":
            path.append(via[node])
            node = via[node].back.head
        amount = min(arc.room for arc in path)
        for arc in path:
            arc.room -= amount
            arc.back.room += amount


def choose_bins(amount: float, bins: dict[int, dict[int, int]]) -> dict[int, int]:
    """For each size class, how many leading bins to take so that their words add up to ``amount``.

    Every class gives its share. What whole bins can't meet passes on from the classes of
    long documents to those of shorter ones, so little is left in the end.
    """
    total = sum(sum(sizes.values()) for sizes in bins.values())
    share, owed, chosen = amount / total if total else 0.0, 0.0, {}
    for size_class in sorted(bins, reverse=True):
        sizes = bins[size_class]
        owed += share * sum(sizes.values())
        taken, last = 0, 0
        for i in range(BINS):
            if size := sizes.get(i, 0):
                if taken + size / 2 > owed:
                    break
                taken += size
            last = i + 1
        chosen[size_class] = last
        owed -= taken
    return chosen


def mix_documents(df: DataFrame, sources: Column, size: Column, targets, keys: list[str], seed: int = 0,
                  copies_col: str = "copies") -> DataFrame:
    """Add ``copies_col``: how many times the mix takes each document (0 to 3).

    ``sources`` is an array column with the sources of a document; a null in it is a source
    too. ``size`` is its length in words. ``targets`` maps each source's total size to its
    quota: a function from ``{source: size}`` to ``{source: words wanted}``. ``keys`` tell
    documents apart for the seeded choice; rows equal in them are taken alike. Documents
    without words or sources are taken 0 times; an existing column of that name is replaced.
    """
    spark = df.sparkSession
    pattern, words, size_class, bin_ = free_names(df, "pattern", "words", "size_class", "bin")
    sorted_sources = F.array_sort(F.array_distinct(sources))
    placed = (df.withColumn(pattern, F.to_json(sorted_sources, {"ignoreNullFields": "false"}))
              .withColumn(words, size)
              .withColumn(size_class, F.when(F.col(words) > 0, F.length(F.bin(words))))
              .withColumn(bin_, F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(BINS)).cast("int")))
    sums = stored(placed.filter((F.col(words) > 0) & (F.size(sources) > 0))
                  .groupBy(F.col(pattern).alias("pattern"), F.col(size_class).alias("size_class"), F.col(bin_).alias("bin"))
                  .agg(F.sum(words).alias("total"), F.any_value(sorted_sources).alias("members")), "mix_bins")
    totals = sums.groupBy("pattern").agg(F.sum("total").alias("total"), F.any_value("members").alias("members")).collect()  # a row per pattern

    source_sizes = defaultdict(int)
    for row in totals:
        for source in row["members"]:
            source_sizes[source] += row["total"]
    supply = {row["pattern"]: row["total"] for row in sorted(totals)}
    flow = route(supply, {row["pattern"]: row["members"] for row in totals}, {s: round(q) for s, q in targets(dict(source_sizes)).items()})
    amounts = spark.createDataFrame([(p, *divmod(amount, supply[p])) for p, amount in flow.items()], "pattern string, whole int, rest long")

    def choose(of_pattern: pd.DataFrame) -> pd.DataFrame:
        bins = {c: dict(zip(same["bin"], same["total"])) for c, same in of_pattern.groupby("size_class")}
        first = of_pattern.iloc[0]
        return pd.DataFrame([(first["pattern"], c, first["whole"], last) for c, last in choose_bins(first["rest"], bins).items()],
                            columns=["p", "c", "w", "l"])

    # At most one row for each size class and bin goes into a group.
    whole, last, p, c = free_names(placed, "whole", "last_bin", "planned_pattern", "planned_class")
    plan = stored(sums.drop("members").join(amounts, "pattern").groupBy("pattern").applyInPandas(choose, "p string, c int, w int, l int"), "mix_plan")
    copies = F.coalesce(F.col(whole) + (F.col(bin_) < F.col(last)).cast("int"), F.lit(0))
    return (placed.join(plan.toDF(p, c, whole, last), (F.col(pattern) == F.col(p)) & (F.col(size_class) == F.col(c)), "left")
            .withColumn(copies_col, copies).drop(pattern, words, size_class, bin_, whole, last, p, c))


def weighted_targets(sizes: dict, cap: float = MAX_REPEATS) -> dict:
    """Quotas for sources that weigh 1, 2, 3, 1, ... in code-point order, null last.

    Together they ask for as many words as there are. No quota exceeds ``cap`` times its
    source; what is cut off goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    quotas, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > cap * sizes[s]}
        if not full:
            return quotas | {s: unit * weights[s] for s in open_}
        quotas |= {s: float(cap * sizes[s]) for s in full}
        left -= sum(quotas[s] for s in full)
        open_ -= full
    return quotas


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the weighted mix of all sources takes from every document, repeats counted."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"))
    sizes = {r["source"]: r["size"] for r in docs.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = weighted_targets(sizes)
    listed = spark.createDataFrame([(s, sizes[s], float(t)) for s, t in targets.items()],
                                   "name string, source_size long, target double")
    mixed = mix_documents(docs, F.array("source"), F.col("size"), lambda _: targets, ["doc_id", "text_hash"])
    return (mixed.join(listed, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
