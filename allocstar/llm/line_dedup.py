"""Remove passages that already occurred earlier in the corpus.

Each three consecutive lines form a window, and so do one or two lines with many words
and a whole text of one or two lines. Windows overlap, so a longer repeated passage is a
run of repeated windows whose covered lines merge into one removal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from allocstar.llm.common import free_names, read_table, stored, word_count

WINDOW_LINES = 3
#: Fewer lines form a window too if they have more words than this.
SHORT_WORDS = 50


def remove_repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every later occurrence of a window of lines out of the texts.

    A window has three lines, or one or two with over 50 words together; a text of one or
    two lines is a window whatever its length. The first occurrence by id (nulls first), then text hash and line, stays. Lines are
    compared without white space at their ends; windows of blank lines alone don't count.
    Empty and null texts stay as they are. Rows equal in
    id and text count as one document and keep equal results. Adds ``removed_lines``, the
    0-based numbers of the lines cut, replacing a column of that name.
    """
    doc, window, found, cut = free_names(df, "document", "window", "found", "cut")
    keyed = df.withColumn(doc, F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")))
    lines = F.transform(F.split(F.col(text_col), "\n"), lambda line: F.trim(F.regexp_replace(line, r"\s+$", "")))
    starts = F.sequence(F.lit(0), F.size("lines") - 1)

    def run(i: Column, size: int) -> Column:
        """The window of so many lines from line i on, or null if these lines form none."""
        words = sum((F.get("words", i + k) for k in range(1, size)), F.get("words", i))
        whole = (i == 0) & (F.size("lines") == size)
        enough = words > (0 if size == WINDOW_LINES else F.when(whole, 0).otherwise(SHORT_WORDS))
        return F.when(enough, F.struct(i.alias("line"), F.lit(size).alias("size"), F.xxhash64(
            *[F.get("lines", i + k) for k in range(size)]).alias("hash")))

    runs = F.flatten(F.transform(starts, lambda i: F.array(*[run(i, size) for size in range(1, WINDOW_LINES + 1)])))
    windows = stored(
        keyed.select(F.col(doc).alias("doc"), lines.alias("lines"))
        .filter("lines is not null")
        .select("doc", "lines", F.transform("lines", word_count).alias("words"))
        .select("doc", F.explode(F.array_compact(runs)).alias(window))
        .select(F.struct("doc", f"{window}.line").alias("at"), f"{window}.size", f"{window}.hash"), "line_windows")
    repeated = (windows.groupBy("hash").agg(F.min("at").alias("first"), F.max("at").alias("last"))
                .filter("first < last").select("hash", "first"))
    covered = (windows.join(repeated, "hash").filter(F.col("at") > F.col("first"))
               .groupBy(F.col("at.doc").alias(found)).agg(F.collect_set(F.struct("at.line", "size")).alias("runs"))
               .select(found, F.array_sort(F.array_distinct(F.flatten(F.transform(
                   "runs", lambda r: F.sequence(r["line"], r["line"] + r["size"] - 1))))).alias(cut)))
    joined = keyed.join(covered, F.col(doc).eqNullSafe(F.col(found)), "left")
    kept = F.filter(F.split(F.col(text_col), "\n"), lambda _, i: ~F.array_contains(cut, i))
    return (joined.withColumn(text_col, F.when(F.col(cut).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
            .withColumn("removed_lines", F.coalesce(cut, F.array().cast("array<int>")))
            .select(*df.drop("removed_lines").columns, "removed_lines"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document already has."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
