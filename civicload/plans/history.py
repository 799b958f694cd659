"""Landing manifest and loader history: refused files, re-landings, run status.

Both tables hold one row per file or run, so they are small next to the data;
still, every report is a grouped aggregate or a window over file ids, never a
driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicload.functions import id_reject_reason, micros_between


def with_as_of(df: DataFrame, time_col: str, as_of=None) -> DataFrame:
    """Add ``__as_of``: the given timestamp, or else the greatest ``time_col`` of ``df``.

    The default is a scalar subquery over a global aggregate (partial max per
    task), so no window ever gathers all rows into one task and no join is
    needed to attach the value.
    """
    if as_of is not None:
        return df.withColumn("__as_of", F.lit(as_of).cast(df.schema[time_col].dataType))
    return df.withColumn("__as_of", df.select(F.max(time_col)).scalar())


def bad_archives(landed_files: DataFrame) -> DataFrame:
    """Complaint archives without exactly one CSV member: ``file_id, path, member_count``."""
    n = F.coalesce(F.size("member_names"), F.lit(0))
    n = F.when(F.col("member_names").isNull(), F.lit(0)).otherwise(n)
    return (
        landed_files.filter(F.col("kind") == "complaints")
        .select("file_id", "path", n.cast("int").alias("member_count"))
        .filter(F.col("member_count") != 1)
    )


def relanded_archives(landed_files: DataFrame) -> DataFrame:
    """Landings of a path after its first one, and whether size and checksum repeat."""
    w = Window.partitionBy("path").orderBy(F.col("landed_at").asc(), F.col("file_id").asc())
    first = F.first(F.struct("file_id", "byte_size", "checksum")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = landed_files.withColumn("__n", F.row_number().over(w)).withColumn("__first", first)
    same = (F.col("byte_size") == F.col("__first.byte_size")) & (F.col("checksum") == F.col("__first.checksum"))
    return ranked.filter("__n > 1").select(
        "file_id", "path", "landed_at",
        F.col("__first.file_id").alias("first_file_id"),
        F.coalesce(same, F.lit(False)).alias("same_content"),
    )


def _latest_run(load_runs: DataFrame) -> DataFrame:
    """Per file: its latest run (latest started_at, ties to the highest run_id)."""
    return load_runs.groupBy("file_id").agg(
        F.max_by(F.struct("run_id", "status"), F.struct("started_at", "run_id")).alias("__last"),
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed_runs"),
        F.max(F.col("status") == "succeeded").alias("loaded"),
    )


def load_status_by_file(landed_files: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Per landed file: runs, failed runs, status of the latest run, whether ever loaded."""
    runs = _latest_run(load_runs).withColumnRenamed("file_id", "__fid")
    j = landed_files.join(runs, landed_files["file_id"] == runs["__fid"], "left")
    return j.select(
        "file_id", "path", "kind",
        F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        F.coalesce("failed_runs", F.lit(0)).cast("bigint").alias("failed_runs"),
        F.col("__last.status").alias("last_status"),
        F.coalesce("loaded", F.lit(False)).alias("loaded"),
    )


def file_load_latency(landed_files: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Seconds from landing to the first successful load, and the attempts up to it."""
    ok = load_runs.filter(F.col("status") == "succeeded").groupBy("file_id").agg(
        F.min_by(F.struct("started_at", "finished_at"), F.struct("started_at", "run_id")).alias("__ok")
    )
    attempts = (
        load_runs.alias("r").join(ok.alias("o"), "file_id")
        .filter(F.col("r.started_at") <= F.col("o.__ok.started_at"))
        .groupBy("file_id").agg(F.count(F.lit(1)).alias("attempts"))
    )
    lf = landed_files.select("file_id", "landed_at")
    micros = micros_between(F.col("landed_at"), F.col("__ok.finished_at"))
    exact = F.floor(micros / F.lit(1_000_000))
    return (
        lf.join(ok, "file_id").join(attempts, "file_id")
        .select("file_id", exact.cast("bigint").alias("latency_seconds"), F.col("attempts").cast("bigint"))
    )


def stalled_load_runs(landed_files: DataFrame, load_runs: DataFrame, as_of=None, min_hours: float = 6.0) -> DataFrame:
    """Runs still 'running' with no finish, older than ``min_hours`` and not superseded."""
    runs = with_as_of(load_runs, "started_at", as_of)
    w = Window.partitionBy("file_id").orderBy(F.col("started_at").desc(), F.col("run_id").desc())
    succeeded_before = F.max(F.col("status") == "succeeded").over(
        Window.partitionBy("file_id").orderBy(F.col("started_at").asc(), F.col("run_id").asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hours = micros_between("started_at", "__as_of") / F.lit(3.6e9)
    ranked = runs.withColumn("__n", F.row_number().over(w)).withColumn("__ok_before", succeeded_before)
    stalled = ranked.filter(
        (F.col("__n") == 1) & (F.col("status") == "running") & F.col("finished_at").isNull() & (hours > min_hours)
    )
    paths = landed_files.groupBy(F.col("file_id").alias("__fid")).agg(F.min("path").alias("path"))
    return stalled.join(paths, stalled["file_id"] == paths["__fid"], "left").select(
        "run_id", "file_id", "path", "started_at",
        hours.alias("hours_running"),
        F.coalesce("__ok_before", F.lit(False)).alias("loaded_before"),
    )


def reconcile_archive_loads(landed_files: DataFrame, raw: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Per landed complaints path: landings, rows, lines, gaps in the lines, refused rows, and whether it was loaded."""
    landed = landed_files.filter(F.col("kind") == "complaints")
    done = load_runs.filter(F.col("status") == "succeeded").select("file_id").distinct().withColumn("done", F.lit(True))
    paths = landed.join(done, "file_id", "left").groupBy("path").agg(
        F.count("*").alias("landings"), F.coalesce(F.max("done"), F.lit(False)).alias("loaded"))
    lines = raw.groupBy("source_file").agg(
        F.count("*").alias("n"), F.count_distinct("line_no").alias("distinct_lines"),
        (F.greatest(F.max("line_no"), F.lit(0)) - F.count_distinct(F.when(F.col("line_no") > 0, F.col("line_no")))).alias("missing"),
        F.count(id_reject_reason("complaint_id")).alias("rejected"))

    def count(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint")

    return paths.join(lines, paths["path"] == lines["source_file"], "left").select(
        "path", "landings", count("n").alias("rows"), count("distinct_lines").alias("lines"), count("missing").alias("missing_lines"),
        count("rejected").alias("rejected_rows"), "loaded",
        (F.col("loaded") & (count("n") > 0) & (count("missing") == 0)).alias("complete"))
