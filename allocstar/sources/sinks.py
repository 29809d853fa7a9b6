"""Writers: routed logs, JSON job documents, catalog feeds and keyed upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from allocstar.functions.text import join_fields


def spread_by(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition rows by ``cols`` into a fixed number of partitions.

    Used before writes that produce one file per group (per resource and source
    file): a repartition by columns alone may be coalesced by adaptive execution
    into a few tasks when the data is small, and one task then opens and commits
    every output file in turn. A repartition with an explicit count is kept, so
    the files are written by as many tasks as the cluster runs at once.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, *cols)


def write_partitions(df: DataFrame, path: str, *cols: str) -> None:
    """Parquet with a folder for each value of ``cols``, for columns with few values.

    Each task keeps a file open for every folder that it writes to. By default Spark would first
    sort all rows of a task by folder, which takes memory for all of them.
    """
    conf, open_files = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(open_files)
    conf.set(open_files, "32")
    try:
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*cols).parquet(path)
    finally:
        conf.set(open_files, before)


def write_routed_log(df: DataFrame, out_dir: str, quoted: bool, fields_col: str = "fields",
                     line_col: str | None = None, by: tuple[str, ...] = ()) -> None:
    """Pipe-separated output, a folder per resource and source file, lines in input order.
    ``by`` names columns whose folders come above these.

    Groups with no rows write nothing; a rerun replaces the groups it writes
    (dynamic partition overwrite) and leaves the others alone.
    """
    text = F.col(line_col) if line_col else join_fields(fields_col, quoted)
    folders = [*by, "resource", "source_file"]
    (spread_by(df.select(*folders, "line_no", text.alias("value")), *folders)
       .sortWithinPartitions(*folders, "line_no")
       .drop("line_no")
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*folders).text(out_dir))


def write_json_jobs(df: DataFrame, bodies: DataFrame | None, out_dir: str, keep_envelope: bool,
                    by: tuple[str, ...] = ()) -> None:
    """Re-nest surviving jobs into one JSON document per resource and source file.

    ``df`` holds ``resource, file_id, source_file, position, job`` (job as JSON
    text). With ``keep_envelope`` the other top-level keys of the original
    document (from ``bodies``: ``file_id, body``) are kept. ``by`` names columns of both
    whose folders come above these.
    """
    folders = [*by, "resource", "source_file"]
    docs = (df.groupBy(*folders, "file_id")
              .agg(F.sort_array(F.collect_list(F.struct("position", "job"))).alias("jobs")))
    jobs_text = F.concat(F.lit("["), F.array_join(F.transform("jobs", lambda j: j["job"]), ","), F.lit("]"))
    jobs_entry = F.create_map(F.lit("jobs"), F.parse_json(jobs_text))
    if keep_envelope and bodies is not None:
        env = bodies.select(
            *by, "file_id",
            F.map_filter(F.expr("try_variant_get(try_parse_json(body), '$', 'map<string,variant>')"),
                         lambda k, v: k != "jobs").alias("envelope"))
        docs = docs.join(env, [*by, "file_id"], "left")
        doc = F.when(F.col("envelope").isNull(), jobs_entry).otherwise(F.map_concat("envelope", jobs_entry))
    else:
        doc = jobs_entry
    value = F.to_json(doc)
    (spread_by(docs.select(*folders, value.alias("value")), *folders)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*folders).text(out_dir))


def write_feed(df: DataFrame, path: str, fmt: str = "csv", quote_all: bool = False,
               order_by: list[str] | None = None, drop: list[str] | None = None) -> None:
    """Catalog export: headerless CSV (minimal or full quoting) or JSON Lines.

    With ``order_by`` the rows are range-partitioned and sorted so the part files
    read in export order; ``drop`` removes helper columns (such as the position)
    after sorting.
    """
    if order_by:
        df = df.orderBy(*order_by)
    if drop:
        df = df.drop(*drop)
    if fmt == "csv":
        (df.write.mode("overwrite")
           .option("header", "false").option("quoteAll", str(quote_all).lower())
           .option("escape", '"').option("emptyValue", "").option("nullValue", "")
           .csv(path))
    elif fmt == "json":
        df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    else:
        raise ValueError(f"unknown feed format {fmt!r}")


def upsert_table(current: DataFrame | None, incoming: DataFrame, keys: list[str], run_ts,
                 created_col: str = "created", modified_col: str = "last_modified") -> DataFrame:
    """Non-truncating load into a keyed table.

    Incoming rows win, rows absent from ``incoming`` stay, ``created`` is kept
    from the first insert and ``last_modified`` moves only when some payload
    value changes (null-safe comparison). ``run_ts`` is a TIMESTAMP column or
    literal; nothing reads the clock.
    """
    run_ts = run_ts if not isinstance(run_ts, str) else F.lit(run_ts).cast("timestamp")
    payload = [c for c in incoming.columns if c not in keys]
    if current is None:
        return incoming.select(*incoming.columns, run_ts.alias(created_col), run_ts.alias(modified_col))
    cur = current.select(*keys, *[F.col(c).alias(f"_cur_{c}") for c in payload + [created_col, modified_col]])
    inc = incoming.select(*keys, *[F.col(c).alias(f"_inc_{c}") for c in payload], F.lit(True).alias("_inc"))
    joined = cur.join(inc, keys, "full_outer")
    same = F.lit(True)
    for c in payload:
        same = same & F.col(f"_cur_{c}").eqNullSafe(F.col(f"_inc_{c}"))
    has_inc = F.col("_inc").isNotNull()
    has_cur = F.col(f"_cur_{created_col}").isNotNull()
    cols = [F.col(k) for k in keys]
    for c in payload:
        cols.append(F.when(has_inc, F.col(f"_inc_{c}")).otherwise(F.col(f"_cur_{c}")).alias(c))
    cols.append(F.when(has_cur, F.col(f"_cur_{created_col}")).otherwise(run_ts).alias(created_col))
    cols.append(F.when(has_inc & (~has_cur | ~same), run_ts)
                 .otherwise(F.col(f"_cur_{modified_col}")).alias(modified_col))
    return joined.select(*cols)
