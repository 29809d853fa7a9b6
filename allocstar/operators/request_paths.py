"""Which actions usually follow each other in the life of an allocation request."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps of the longest path that is looked for.
MOST_STEPS = 6


def request_paths(actions: DataFrame, requests: DataFrame, lookup_codes: DataFrame, least_share: float) -> DataFrame:
    """Ordered patterns of action types that at least ``least_share`` of the requests show.

    A request shows a pattern if its actions hold the types in that order, with others
    between them or not. Deleted requests and actions don't count. Actions go by entry date, then id.
    Returns the ``path``, its number of ``steps``, and how many ``requests`` and what ``share`` show it.
    """
    types = F.broadcast(lookup_codes.where(F.col("kind") == "action_type").select(F.col("code_id").alias("action_type_id"), F.col("name").alias("type")))
    live = actions.where(~F.col("is_deleted")).join(requests.where(~F.col("is_deleted")).select("request_id"), "request_id", "left_semi")
    step = F.struct("entry_date", "action_id", F.coalesce("type", F.lit("Unknown")).alias("type"))
    lives = live.join(types, "action_type_id", "left").groupBy("request_id").agg(F.array_sort(F.collect_list(step)).alias("steps"))
    sequences = lives.select(F.transform("steps", lambda s: F.array(s["type"])).alias("sequence")).checkpoint()
    found = PrefixSpan(minSupport=least_share, maxPatternLength=MOST_STEPS).findFrequentSequentialPatterns(sequences)
    path = F.flatten("sequence")
    return found.select(F.array_join(path, " > ").alias("path"), F.size(path).alias("steps"), F.col("freq").alias("requests"),
                        (F.col("freq") / sequences.select(F.count("*")).scalar()).alias("share"))
