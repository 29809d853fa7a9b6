"""Run-time guards expressed as Spark filters, so violations fail the job on executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fail_when(df: DataFrame, condition: Column, message: Column | str) -> DataFrame:
    """Keep every row, but fail the run when ``condition`` holds for one of them."""
    msg = F.lit(message) if isinstance(message, str) else message
    failure = F.when(condition, F.raise_error(msg))
    return df.where(F.coalesce(failure.cast("boolean"), F.lit(True)))
