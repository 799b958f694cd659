"""Jobs that write tables: loads, upserts, backfills, refreshes and exports.

Each job takes the ``root`` folder that holds its tables and returns the target's
contents afterwards. Jobs that replace tables keep them, by default, in one
lasting folder per data folder below the session's shared work folder
(``spark.checkpoint.dir``), so the next run replaces what this one left. Jobs that
change a table of stored complaints start, by default, from those of the data
folder in a fresh root; pass a lasting ``root`` to carry the table on.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicload.operators import inner_join, rename_columns, select_columns
from civicload.operators.constraints import KeyViolation
from civicload.plans import complaints as cp
from civicload.plans import demographics as dp
from civicload.plans import loads as lp
from civicload.plans import responses as resp
from civicload.plans.merge import merge_places_complaints
from civicload.sources import jdbc
from civicload.sources.publish import (
    commit, lasting_root, new_run_root, publish, publish_together, read_published, stage, stage_parts,
)
from civicload.sources.tables import Tables
from civicload.sources.typed_tables import ColumnSpec, create_table_as
from civicload.jobs import core

log = logging.getLogger(__name__)

COMPLAINTS_TABLE = "complaints"


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).stored_complaints


def _batch7(typed: DataFrame) -> DataFrame:
    return typed.select(F.col("id").cast("bigint").alias("id"), *cp.COMPLAINT_COLUMNS[1:])


def _replace(spark: SparkSession, data_dir: str, root: str | None, job: str, tables: dict[str, DataFrame]) -> DataFrame:
    root = root or lasting_root(spark, data_dir, job)
    publish_together(spark, root, tables)
    return read_published(spark, root, next(iter(tables)))


def ingest_complaints(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the typed complaints, and beside them the raw rows with an unusable id and the reason."""
    typed, rejects = cp.type_complaints(Tables(spark, data_dir).complaint_rows)
    return _replace(spark, data_dir, root, "ingest_complaints", {"complaints_typed": typed, "complaint_rejects": rejects})


def ingest_demographics(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace the demographics table, and list the refused files by path beside it."""
    return _replace(spark, data_dir, root, "ingest_demographics", {
        "demographics": core.ingest_demographics(spark, data_dir),
        "refused_files": dp.refused_profile_files(Tables(spark, data_dir).landed_files)})


def clean_complaints(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the cleaned complaints; any over-long text fails the job and keeps the old table."""
    return _replace(spark, data_dir, root, "clean_complaints", {"complaints_clean": core.clean_complaints(spark, data_dir)})


def clean_demographics(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the cleaned and numbered places."""
    return _replace(spark, data_dir, root, "clean_demographics", {"demographics_clean": core.clean_demographics(spark, data_dir)})


def dedup_response_events(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the response feed without re-sent copies."""
    events = resp.dedup_response_events(Tables(spark, data_dir).company_responses)
    return _replace(spark, data_dir, root, "dedup_response_events", {"response_events": events})


def complaint_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write every version of each complaint with the time it was current."""
    t = Tables(spark, data_dir)
    return _replace(spark, data_dir, root, "complaint_history", {"complaint_history": cp.complaint_history(t.complaint_rows, t.landed_files)})


def store_load_rejects(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store what the loads refuse: a list of rows and files with reasons, and the refused rows with all their fields."""
    t = Tables(spark, data_dir)
    return _replace(spark, data_dir, root, "store_load_rejects", {
        "load_rejects": cp.load_rejects(t.complaint_rows, t.landed_files),
        "complaint_rejects": cp.type_complaints(t.complaint_rows)[1]})


MIGRATED_SPEC = [
    ColumnSpec("complaint_id", "bigint"), ColumnSpec("product", "string", 255), ColumnSpec("issue", "string"),
    ColumnSpec("company", "string", 255), ColumnSpec("state", "string", 50), ColumnSpec("submitted_via", "string", 255),
    ColumnSpec("date_received", "date"),
]


def migrate_stored_complaints(spark: SparkSession, data_dir: str, root: str | None = None,
                              names: Mapping[str, str] = {"id": "complaint_id"}) -> DataFrame:
    """Copy the stored complaints into a new typed table under new column names, with real NULLs for the text 'nan'."""
    stored = select_columns(_stored(spark, data_dir), cp.COMPLAINT_COLUMNS)
    filled = stored.withColumns({c: F.when(F.col(c) != "nan", F.col(c)) for c in cp.TEXT_COLUMNS})
    renamed = rename_columns(filled, names)
    spec = [dataclasses.replace(c, name=new) for c, new in zip(MIGRATED_SPEC, renamed.columns)]
    return create_table_as(renamed, root or new_run_root(spark, "migrate_stored_complaints"), "complaints", spec, renamed.columns)


def load_complaints_strict(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append the typed batch all-or-nothing under the primary key on id.

    A batch with any violation is refused whole: the violating ids are
    published beside the table and logged, and the table stays as stored.
    """
    root = root or new_run_root(spark, "load_complaints_strict")
    lp.seed_table(_stored(spark, data_dir), root, COMPLAINTS_TABLE)
    try:
        return lp.append_strict(_batch7(core.ingest_complaints(spark, data_dir)), root, COMPLAINTS_TABLE)
    except KeyViolation as exc:
        log.error("complaint load refused: %s", exc)
        return read_published(spark, root, COMPLAINTS_TABLE)


def first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted id, its earliest delivery: first-landed file, then lowest line."""
    t = Tables(spark, data_dir)
    typed = cp.with_landing(core.ingest_complaints(spark, data_dir), t.landed_files)
    order = F.struct(F.col("first_landed_at").isNull(), "first_landed_at", "line_no")
    picked = typed.groupBy("id").agg(F.min_by(F.struct(*cp.COMPLAINT_COLUMNS[1:]), order).alias("__r"))
    return picked.select(F.col("id").cast("bigint"), *[F.col(f"__r.{c}").alias(c) for c in cp.COMPLAINT_COLUMNS[1:]])


def load_complaints_skip_existing(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append only ids new to the stored table, each as its earliest delivery."""
    root = root or new_run_root(spark, "load_complaints_skip_existing")
    lp.seed_table(_stored(spark, data_dir), root, COMPLAINTS_TABLE)
    known = read_published(spark, root, COMPLAINTS_TABLE).select("id")
    skipped = core.ingest_complaints(spark, data_dir).join(known, "id", "left_semi").count()
    table, _ = lp.append_new(first_deliveries(spark, data_dir), root, COMPLAINTS_TABLE)
    log.info("load_complaints_skip_existing: %d rows were skipped, as their ids are stored already", skipped)
    return table


def upsert_complaints(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the current delivery of each complaint into the stored table."""
    root = root or new_run_root(spark, "upsert_complaints")
    lp.seed_table(_stored(spark, data_dir), root, COMPLAINTS_TABLE)
    current = _batch7(core.current_complaints(spark, data_dir))
    return lp.upsert(current, root, COMPLAINTS_TABLE)


def _distinct_lines(typed: DataFrame) -> DataFrame:
    return typed.dropDuplicates(["source_file", "line_no"])


def resume_pending(spark: SparkSession, data_dir: str, root: str, target: str = "complaints_typed") -> DataFrame:
    """Load every complaint archive without a successful run, exactly once, into ``target``.

    Done paths are those with a succeeded run in the landing history, in this
    library's own run history, or already present in ``target`` (so a stop
    between the data commit and the run records loses and doubles nothing).
    """
    t = Tables(spark, data_dir)
    runs_ok = (
        t.load_runs.filter(F.col("status") == "succeeded").select("file_id")
        .join(t.landed_files.select("file_id", "path"), "file_id").select("path")
    )
    done = runs_ok.unionByName(lp.loaded_paths(spark, root, "complaints"))
    if lp.is_published(spark, root, target):
        done = done.unionByName(read_published(spark, root, target).select(F.col("source_file").alias("path")))
    done = done.distinct()
    typed = core.ingest_complaints(spark, data_dir)
    pending = _distinct_lines(typed.join(done, typed["source_file"] == done["path"], "left_anti"))
    started = dt.datetime.now()
    files = t.complaint_rows.select("source_file").distinct().join(done, F.col("source_file") == done["path"], "left_anti")
    try:
        staged = stage_parts(pending, root, target, "source_file")
        commit(spark, root, staged, "swap")
    except Exception:
        lp.record_file_runs(root, files.withColumn("count", F.lit(None)), "complaints", started, dt.datetime.now(), "failed")
        raise
    per_file = spark.read.parquet(*[s.path for s in staged]).groupBy("source_file").count()
    counts = files.join(per_file, "source_file", "left").fillna(0, ["count"])
    lp.record_file_runs(root, counts, "complaints", started, dt.datetime.now())
    return read_published(spark, root, target)


def resume_pending_loads(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Restart the complaint load: the typed rows of every archive not yet loaded."""
    return resume_pending(spark, data_dir, root or new_run_root(spark, "resume_pending_loads"))


def backfill_path(spark: SparkSession, data_dir: str) -> str | None:
    """The archive a default backfill reprocesses: the complaints path landed most recently."""
    lf = Tables(spark, data_dir).landed_files
    row = lf.filter(F.col("kind") == "complaints").agg(F.max_by("path", F.struct("landed_at", "file_id"))).first()
    return row[0] if row else None


def reload_archive_into(spark: SparkSession, data_dir: str, root: str, path: str,
                        target: str = "complaints_typed") -> DataFrame:
    """Replace the rows ``target`` holds from archive ``path`` by a fresh typing of it.

    Each archive has a folder of its own, so the files of other archives stay as
    they are. The archive's rejects replace its earlier ones in the same step, and the
    run is recorded. Returns the rows from ``path``.
    """
    raw = Tables(spark, data_dir).complaint_rows.filter(F.col("source_file") == F.lit(path))
    typed, rejects = cp.type_complaints(raw)
    started = dt.datetime.now()
    if not lp.is_published(spark, root, target):
        commit(spark, root, stage_parts(_distinct_lines(core.ingest_complaints(spark, data_dir)), root, target, "source_file"))
    staged = [stage(_distinct_lines(typed), root, target, part=path), stage(rejects, root, "complaint_rejects", part=path)]
    commit(spark, root, staged, "swap")
    lp.record_runs(spark, root, [(path, "complaints", started, dt.datetime.now(), "succeeded", None)])
    return read_published(spark, root, target, parts=[path])


def reload_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Backfill the most recently landed complaint archive."""
    path = backfill_path(spark, data_dir)
    root = root or new_run_root(spark, "reload_archive")
    if path is None:
        return core.ingest_complaints(spark, data_dir).limit(0)
    return reload_archive_into(spark, data_dir, root, path)


def refresh_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace table ``name`` by ``df``: write first, then switch readers in one step."""
    publish(df, root, name)
    return read_published(df.sparkSession, root, name)


def refresh_merged_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace the merged table with a fresh state merge, never leaving it empty or partial."""
    root = root or lasting_root(spark, data_dir, "refresh_merged_table")
    return refresh_table(core.merge_by_state(spark, data_dir), root, "merged")


def nightly(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Ingest, clean, deduplicate and merge; publish every table together at the end.

    Refused rows, with their raw values, and refused files are stored with the reason.
    All new versions are written first; readers are switched only after every
    step succeeded, so a failure leaves all published tables as they were.
    """
    t = Tables(spark, data_dir)
    typed, rejects = cp.type_complaints(t.complaint_rows)
    flat = core.ingest_demographics(spark, data_dir)
    staged = [stage(typed, root, "complaints_typed"), stage(flat, root, "demographics")]
    typed_r = spark.read.parquet(staged[0][2])
    flat_r = spark.read.parquet(staged[1][2])
    clean_c = cp.clean_complaints(typed_r)
    clean_d = dp.clean_demographics(flat_r)
    staged += [stage(clean_c, root, "complaints_clean"), stage(clean_d, root, "demographics_clean")]
    dedup_c = cp.dedup_complaints(spark.read.parquet(staged[2][2]))
    dedup_d = dp.dedup_demographics(spark.read.parquet(staged[3][2]))
    staged += [stage(dedup_c, root, "complaints_dedup"), stage(dedup_d, root, "demographics_dedup")]
    merged = merge_places_complaints(spark.read.parquet(staged[5][2]), spark.read.parquet(staged[4][2]))
    staged.append(stage(merged, root, "merged"))
    staged += [stage(rejects, root, "complaint_rejects"), stage(cp.refused_files(t.landed_files), root, "refused_files")]
    commit(spark, root, staged)
    return read_published(spark, root, "merged")


def nightly_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The daily job: ingest both sources, clean, deduplicate, merge and publish."""
    return nightly(spark, data_dir, root or lasting_root(spark, data_dir, "nightly_refresh"))


REPORTED_STEPS = [
    # step, tables it reads, table it writes, kind of landed file it may refuse
    ("ingest_complaints", (), "complaints_typed", "complaints"),
    ("ingest_demographics", (), "demographics", "demographics"),
    ("clean_complaints", ("complaints_typed",), "complaints_clean", None),
    ("clean_demographics", ("demographics",), "demographics_clean", None),
    ("dedup_complaints", ("complaints_clean",), "complaints_dedup", None),
    ("dedup_demographics", ("demographics_clean",), "demographics_dedup", None),
    ("merge_by_state", ("complaints_dedup", "demographics_dedup"), "merged", None),
]


def nightly_refresh_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the daily job, and report for each step the rows that went in and came out and the files refused.

    Counts are taken from the published tables, so they are those of what was stored.
    """
    root = root or lasting_root(spark, data_dir, "nightly_refresh")
    nightly(spark, data_dir, root)
    t = Tables(spark, data_dir)
    landed = {"complaints": t.complaint_rows, "demographics": t.zip_profiles}
    names = {name for _, read, wrote, _ in REPORTED_STEPS for name in (*read, wrote)}
    rows = {name: read_published(spark, root, name).count() for name in names} | {k: df.count() for k, df in landed.items()}
    refused = dict(read_published(spark, root, "refused_files").groupBy("kind").count().collect())
    return spark.createDataFrame(
        [(step, sum(rows[name] for name in read or (kind,)), rows[wrote], refused.get(kind, 0)) for step, read, wrote, kind in REPORTED_STEPS],
        "step string, rows_in bigint, rows_out bigint, refused_files bigint")


def complaint_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored complaints joined to their company responses: ``id, product, response``."""
    t = Tables(spark, data_dir)
    s = t.stored_complaints.select("id", "product")
    r = t.company_responses.select("complaint_id", "response")
    return inner_join(s, r, ["id"], ["complaint_id"]).select("id", "product", "response")


def refresh_complaint_responses(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Empty and refill the complaint-response table as one switch."""
    root = root or lasting_root(spark, data_dir, "refresh_complaint_responses")
    return refresh_table(complaint_responses(spark, data_dir), root, "complaint_responses")


def publish_by_month(clean: DataFrame, root: str, name: str = "complaints_by_month") -> DataFrame:
    """Write cleaned complaints in folders by year and month received; NULL dates in their own."""
    out = clean.withColumns({
        "received_year": F.year("date_received").cast("int"),
        "received_month": F.month("date_received").cast("int"),
    })
    # Months are brought together, and large ones split by size, so each gets as many files as it fills.
    spread = out.hint("rebalance", F.col("received_year"), F.col("received_month"))
    publish(spread, root, name, partition_by=["received_year", "received_month"])
    back = read_published(clean.sparkSession, root, name)
    return back.select(*cp.COMPLAINT_COLUMNS, F.col("received_year").cast("int"), F.col("received_month").cast("int"))


def publish_complaints_by_month(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Cleaned complaints written partitioned by year and month received, read back."""
    return publish_by_month(core.clean_complaints(spark, data_dir), root or lasting_root(spark, data_dir, "publish_complaints_by_month"))


def export_merged_jdbc(spark: SparkSession, data_dir: str, url: str | None = None, user: str | None = None,
                       password: str | None = None, mode: str = "replace") -> DataFrame:
    """Publish the merged result to a database table over JDBC and read it back.

    ``mode`` replaces the table's rows or appends to them. Without a user the login
    is that of the process. Without a ``url`` here or in the session setting
    ``spark.civicload.jdbc.url`` this uses an in-process embedded database that
    lives only as long as the session.
    """
    url = url or spark.conf.get("spark.civicload.jdbc.url", None) or jdbc.embedded_url("civicload")
    props = jdbc.connection_properties(user, password)
    merged = core.merge_by_state(spark, data_dir)
    {"replace": jdbc.replace_table, "append": jdbc.append_rows}[mode](merged, url, "MERGED_BY_STATE", props)
    return jdbc.read_table(spark, url, "MERGED_BY_STATE", merged.schema, props, split_by=("zipcode", 0, 100_000))


def complaint_changes_since_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current complaint as 'new', 'changed' (with the differing columns) or 'same'."""
    cur = _batch7(core.current_complaints(spark, data_dir))
    st = _stored(spark, data_dir).select(*[F.col(c).alias(f"__s_{c}") for c in cp.COMPLAINT_COLUMNS])
    j = cur.join(st, cur["id"] == st["__s_id"], "left")
    diffs = [F.when(~F.col(c).eqNullSafe(F.col(f"__s_{c}")), F.lit(c)) for c in cp.COMPLAINT_COLUMNS[1:]]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    new = F.col("__s_id").isNull()
    return j.select(
        "id",
        F.when(new, "new").when(F.size(changed) > 0, "changed").otherwise("same").alias("change"),
        F.when(new, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )


def status_table(ids: DataFrame, responses: DataFrame) -> DataFrame:
    """One status row per id from its latest response event (NULL and 0 without events)."""
    latest = resp.latest_response_per_complaint(responses)
    j = ids.join(latest, ids["id"] == latest["complaint_id"], "left")
    return j.select(
        "id", F.col("response").alias("last_response"), F.col("event_time").alias("last_response_at"),
        "timely", F.coalesce("events", F.lit(0)).cast("bigint").alias("responses"),
    )


def complaint_status_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the latest company response per complaint into a status table keyed by id."""
    t = Tables(spark, data_dir)
    ids = (
        t.stored_complaints.select("id")
        .unionByName(core.current_complaints(spark, data_dir).select(F.col("id").cast("bigint")))
        .distinct()
    )
    root = root or new_run_root(spark, "complaint_status_upsert")
    lp.seed_table(status_table(ids, t.company_responses.limit(0)), root, "complaint_status")
    return lp.upsert(status_table(ids, t.company_responses), root, "complaint_status")
