"""Which jobs held the same node at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from allocstar.operators.feeds import with_computed

#: Jobs are compared within a node and such a stretch of time.
BIN_SECONDS = 6 * 3600


def _numbers(part: Column) -> Column:
    """The numbers of a bracket such as ``[08-10,12]``, with their leading zeros."""

    def counted(span: Column) -> Column:
        first, last = (F.split_part(span, F.lit("-"), F.lit(i)) for i in (1, 2))
        low, high = first.try_cast("bigint"), last.try_cast("bigint")
        padded = lambda n: F.lpad(n.cast("string"), F.greatest(F.length(n.cast("string")), F.length(first)), F.lit("0"))
        return F.when(span.contains("-") & (high >= low), F.transform(F.sequence(low, F.greatest(high, low)), padded)).otherwise(
            F.when(~span.contains("-"), F.array(span)).otherwise(F.array().cast("array<string>")))

    return F.flatten(F.transform(F.split(F.substring(part, 2, 1 << 30), ",|\\]"), lambda s: F.when(s != "", counted(s)).otherwise(F.array().cast("array<string>"))))


def node_names(node_list: Column) -> Column:
    """The different nodes of a host list such as ``a[001-003,007],b12``; none for an empty or unassigned one."""
    nothing = F.array().cast("array<string>")

    def expanded(item: Column) -> Column:
        parts = F.regexp_extract_all(item, F.lit(r"\[[^\]]*\]|[^\[]+"), 0)
        endings = lambda p: F.when(p.startswith("["), _numbers(p)).otherwise(F.array(p))
        return F.aggregate(parts, F.array(F.lit("")), lambda names, p: F.flatten(
            F.transform(names, lambda name: F.transform(endings(p), lambda e: F.concat(name, e)))))

    items = F.filter(F.split(node_list, r",(?![^\[]*\])"), lambda i: i != "")
    return F.when(node_list.isNull() | (node_list == "None assigned"), nothing).otherwise(
        F.array_distinct(F.flatten(F.transform(items, expanded))))


def _places(names: Column) -> Column:
    """Each node name as a block of 50 names, alike up to the last two digits, and its number in the block."""

    def place(name: Column) -> Column:
        digit = lambda from_end: F.position(F.substring(name, -from_end, 1), F.lit("0123456789")) - 1
        number = F.when((F.length(name) > 2) & (digit(2) >= 0) & (digit(1) >= 0), digit(2) * 10 + digit(1))
        numbered = F.struct(F.concat(F.when(digit(2) < 5, F.lit("<")).otherwise(F.lit(">")), F.substring(name, F.lit(1), F.length(name) - 2)).alias("block"),
                            (number % 50).alias("bit"))
        return F.when(number.isNull(), F.struct(F.concat(F.lit("="), name).alias("block"), F.lit(0).alias("bit"))).otherwise(numbered)

    return F.transform(names, place)


def held_nodes(facts: DataFrame) -> DataFrame:
    """The blocks of nodes that each job held, one row per job and block.

    A host list names up to hundreds of neighbouring nodes, which take only a few blocks.
    """
    jobs = facts.where(F.col("end") > F.col("start")).select("resource", F.struct("start", "job_id", "submit").alias("job"), "end", "node_list")
    jobs = with_computed(jobs, names=node_names(F.col("node_list")))
    jobs = with_computed(jobs.select("resource", "job", "end", "names"), places=_places(F.col("names")))
    bits = lambda block: F.aggregate(F.filter("places", lambda p: p["block"] == block), F.lit(0).cast("bigint"),
                                     lambda mask, p: mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), p["bit"])))
    blocks = F.transform(F.array_distinct(F.transform("places", lambda p: p["block"])), lambda b: F.struct(b.alias("block"), bits(b).alias("nodes")))
    return jobs.select("resource", "job", "end", F.inline(blocks))


def double_bookings(held: DataFrame) -> DataFrame:
    """Pairs of jobs of one resource that ran at the same time on a common node, from ``held_nodes``.

    The first job of a pair started first; ties go by job id, then time of submission. A job
    runs from its start up to, but not including, its end. Each job is looked up
    only in the stretch of time and the blocks of nodes where it started, among the jobs running
    there, so a pair is found once for each common block.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    stretch = lambda at: F.floor(F.timestamp_diff("SECOND", epoch, at) / BIN_SECONDS)
    running = held.select("resource", "block", "nodes", "job", "end", F.explode(F.sequence(stretch(F.col("job.start")), stretch(F.col("end")))).alias("stretch"))
    started = held.select("resource", "block", F.col("nodes").alias("other_nodes"), F.col("job").alias("other"), F.col("end").alias("other_end"),
                          stretch(F.col("job.start")).alias("stretch"))
    common = F.col("nodes").bitwiseAND(F.col("other_nodes"))
    pairs = running.join(started, ["resource", "block", "stretch"]).where(
        (common != 0) & (F.col("job") < F.col("other")) & (F.col("end") > F.col("other.start")))
    both = F.least(F.min("end"), F.min("other_end"))
    return (pairs.groupBy("resource", "job", "other").agg(F.sum(F.bit_count(common)).alias("shared_nodes"), both.alias("until"))
            .select("resource", "job.job_id", "job.submit", F.col("other.job_id").alias("other_job_id"), F.col("other.submit").alias("other_submit"),
                    "shared_nodes", F.timestamp_diff("SECOND", F.col("other.start"), F.col("until")).alias("overlap_seconds")))


def double_booked_nodes(facts: DataFrame) -> DataFrame:
    """``double_bookings`` of job facts."""
    return double_bookings(held_nodes(facts))
