"""Named jobs over a folder of stored tables.

Every function takes ``(spark, tables_dir)``: it reads the tables it needs from
``{tables_dir}/{name}.parquet`` and returns the job's result as a DataFrame. Jobs that write
(snapshot files, summary tables, stream checkpoints) write under a fresh folder of the session's
shared checkpoint area and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwater.operators import analysis_table, audit, averages, dashboard, fetch, history, landed, outdated, outlook, reconcile, snapshots, storage
from headwater.plans import analyse as analyse_plan
from headwater.plans import collect as collect_plan
from headwater.plans import chain as chain_plan
from headwater.plans import backup, exports, resume
from headwater.plans import load as load_plan
from headwater.plans import refresh as refresh_plan
from headwater.plans.store import KeyedSummaryTable, PublishedTable, YearPartitionedHistory, upsert_rows
from headwater.session import work_area
from headwater.sources.tables import AVERAGE_COLUMNS, DAM_ANALYSIS, read_table
from headwater.spec import MEASURES
from headwater.streaming import alerts
from headwater.streaming import jobs as streaming

log = logging.getLogger(__name__)

# Analysis date of the scheduled daily summaries, and of the backfill checks below.
AS_OF = dt.date(2026, 6, 30)
# As-of date of the capped backfill: readings dated after it are ignored.
BACKFILL_AS_OF = dt.date(2025, 1, 1)
# First and last analysis date of the daily series backfill.
SERIES_START = dt.date(2026, 6, 1)
SERIES_END = dt.date(2026, 6, 30)
# Dams of the single-dam reports.
REPORT_DAM_IDS = ("00000007", "00000100")
SINGLE_DAM_ID = "00000007"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------- analysis


def dam_trailing_averages(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Every dam's 12 trailing averages as of ``as_of`` (catalog dams without readings included)."""
    return averages.dam_trailing_averages(_t(spark, tables_dir, "dam_readings"), _t(spark, tables_dir, "dams"), as_of)


def overall_trailing_averages(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The 12 trailing averages over all dams together, upserted by date into the overall table.

    Returns the stored row for ``as_of`` read back from the table.
    """
    row = averages.overall_trailing_averages(_t(spark, tables_dir, "dam_readings"), as_of)
    table = KeyedSummaryTable(spark, work_area(spark, "overall_dam_analysis"), ["analysis_date"])
    table.upsert(row)
    return table.read().where(F.col("analysis_date") == F.lit(as_of)).select(*row.columns)


def latest_overall_analysis(spark: SparkSession, tables_dir: str, dates=(AS_OF, AS_OF - dt.timedelta(days=1))) -> DataFrame:
    """The most recent row of the overall analysis table, after analyses of ``dates`` were upserted."""
    table = KeyedSummaryTable(spark, work_area(spark, "overall_dam_analysis"), ["analysis_date"])
    readings = _t(spark, tables_dir, "dam_readings")
    for as_of in dates:
        table.upsert(averages.overall_trailing_averages(readings, as_of), partitions=[as_of])
    return table.read().orderBy(F.desc("analysis_date")).limit(1).select("analysis_date", *AVERAGE_COLUMNS)


def dam_and_overall_averages(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Per-dam rows and one overall row, from one pass over the history."""
    return averages.dam_and_overall_averages(
        _t(spark, tables_dir, "dam_readings"), _t(spark, tables_dir, "dams"), as_of
    )


def horizon_row_counts(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Per dam, history rows in total, per horizon and in the future."""
    return averages.horizon_row_counts(_t(spark, tables_dir, "dam_readings"), _t(spark, tables_dir, "dams"), as_of)


def horizon_filter(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """History rows inside the longest horizon with flags for the shorter ones."""
    return averages.horizon_rows(_t(spark, tables_dir, "dam_readings"), as_of)


def dam_history_window(spark: SparkSession, tables_dir: str, as_of=AS_OF, dam_ids=REPORT_DAM_IDS) -> DataFrame:
    """The history of chosen dams inside the longest horizon, as the analysis reads it."""
    rows = averages.horizon_rows(_t(spark, tables_dir, "dam_readings"), as_of, dam_ids=dam_ids)
    return rows.drop("in_12_months", "in_5_years")


def analyse_one_dam(spark: SparkSession, tables_dir: str, as_of=AS_OF, dam_id=SINGLE_DAM_ID) -> DataFrame:
    """One dam's averages and its 'overall' taken over that dam alone."""
    return averages.single_dam_analysis(_t(spark, tables_dir, "dam_readings"), dam_id, as_of)


def averages_capped_at_as_of(spark: SparkSession, tables_dir: str, as_of=BACKFILL_AS_OF) -> DataFrame:
    """Per-dam averages that ignore readings dated after ``as_of``, for backfills."""
    return averages.dam_trailing_averages(
        _t(spark, tables_dir, "dam_readings"), _t(spark, tables_dir, "dams"), as_of, cap_at_as_of=True
    )


def analysis_series(spark: SparkSession, tables_dir: str, start=SERIES_START, end=SERIES_END) -> DataFrame:
    """Per-dam trailing averages for every day of a date range."""
    return averages.trailing_average_series(
        _t(spark, tables_dir, "dam_readings"), start, end, catalog=_t(spark, tables_dir, "dams")
    )


def overall_analysis_series(spark: SparkSession, tables_dir: str, start=SERIES_START, end=SERIES_END) -> DataFrame:
    """Overall trailing averages for every day of a date range."""
    return averages.trailing_average_series(_t(spark, tables_dir, "dam_readings"), start, end, per_dam=False)


def dam_capacity_utilisation(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Per catalog dam, trailing mean storage volume as a share of its capacity."""
    return averages.capacity_utilisation(_t(spark, tables_dir, "dam_readings"), _t(spark, tables_dir, "dams"), as_of)


def dam_inflow_release_balance(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Per dam, mean inflow minus mean release over each trailing horizon."""
    return averages.inflow_release_balance(_t(spark, tables_dir, "dam_readings"), _t(spark, tables_dir, "dams"), as_of)


def utilisation_by_dated_capacity(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Per dam, mean share in use of the capacity in force on each reading's date, per horizon."""
    return storage.dated_utilisation(
        _t(spark, tables_dir, "dam_readings"), _t(spark, tables_dir, "capacity_changes"), as_of
    )


def system_storage_by_day(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Water stored in all dams together on each day of the longest horizon."""
    return storage.system_storage(_t(spark, tables_dir, "dam_readings"), _t(spark, tables_dir, "dams"), as_of)


def seasonal_storage_comparison(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Each dam's latest percentage full against the same calendar month of earlier years."""
    return storage.seasonal_comparison(_t(spark, tables_dir, "dam_readings"), as_of)


def dam_reading_gaps(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Per dam, the runs of days in the longest horizon without a reading."""
    return storage.reading_gaps(_t(spark, tables_dir, "dam_readings"), _t(spark, tables_dir, "dams"), as_of)


def worst_drawdowns(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Each dam's greatest fall in storage, and when it recovered."""
    return outlook.worst_drawdowns(_t(spark, tables_dir, "dam_readings"), as_of)


def monthly_water_accounts(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Per dam and month: storage at both ends, inflow, release and what these leave unexplained."""
    return outlook.monthly_accounts(_t(spark, tables_dir, "dam_readings"), as_of)


def storage_outlook(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """How full each dam may be in 90 days, by the changes of the same season in earlier years."""
    return outlook.seasonal_outlook(_t(spark, tables_dir, "dam_readings"), as_of)


# ---------------------------------------------------------------- history


def last_write_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current history: the last write per (dam, date)."""
    return history.last_write_per_key(_t(spark, tables_dir, "dam_readings"))


def replay_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot of the log: keys after it, keys it added, keys it changed."""
    return history.replay_growth(_t(spark, tables_dir, "dam_readings"))


def superseded_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes replaced by a later write to the same (dam, date)."""
    return history.superseded_writes(_t(spark, tables_dir, "dam_readings"))


def corrected_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dam, dates whose values a later write corrected."""
    return history.corrected_dates(_t(spark, tables_dir, "dam_readings"))


def future_dated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows dated after the day their snapshot was loaded."""
    return audit.future_dated(_t(spark, tables_dir, "dam_readings"))


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per lateness band (days from reading date to load day)."""
    return audit.lateness_bands(_t(spark, tables_dir, "dam_readings"))


def uncatalogued_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dams with history but no catalog entry."""
    return audit.uncatalogued(_t(spark, tables_dir, "dam_readings"), _t(spark, tables_dir, "dams"))


def silent_dams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog dams without any reading."""
    return audit.silent(_t(spark, tables_dir, "dam_readings"), _t(spark, tables_dir, "dams"))


def recent_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten most recent history rows, ties by dam id."""
    return audit.recent(_t(spark, tables_dir, "dam_readings"), n)


def latest_reading_per_dam(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dam's newest history row."""
    return audit.latest_per_dam(_t(spark, tables_dir, "dam_readings"))


def dam_freshness(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Per catalog dam, days since its newest reading not after ``as_of``."""
    return audit.freshness(_t(spark, tables_dir, "dam_readings"), _t(spark, tables_dir, "dams"), as_of)


def replayed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot, exact copies in the readings log."""
    return audit.replayed(_t(spark, tables_dir, "dam_readings"))


def approx_distinct_dams_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot, the estimated number of distinct dams."""
    return audit.approx_distinct_dams(_t(spark, tables_dir, "dam_readings"))


def approx_percentage_full_quantiles(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Per dam, approximate 10th/50th/90th percentiles of percentage full over the last year."""
    return audit.approx_quantiles(_t(spark, tables_dir, "dam_readings"), "percentage_full", as_of)


def check_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored table: rows, whether it has any, newest date; warns for empty tables."""
    report = audit.table_load_report({
        "dam_readings": (_t(spark, tables_dir, "dam_readings"), "date"),
        "dam_analysis": (_t(spark, tables_dir, "dam_analysis"), "analysis_date"),
    })
    audit.warn_empty_tables(report)
    return report


def catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole catalog as stored; fails if it cannot be read."""
    return audit.catalog_export(_t(spark, tables_dir, "dams"))


# ---------------------------------------------------------------- stored analysis


def latest_dam_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dam's most recent stored analysis row."""
    return analysis_table.latest_analysis(_t(spark, tables_dir, "dam_analysis"))


def dam_analysis_history(spark: SparkSession, tables_dir: str, dam_ids=REPORT_DAM_IDS) -> DataFrame:
    """Stored analysis of chosen dams over time, one row per analysis date."""
    return analysis_table.analysis_history(_t(spark, tables_dir, "dam_analysis"), dam_ids)


def analysis_reruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis keys written more than once on the same day, and whether values changed."""
    return analysis_table.same_day_reruns(_t(spark, tables_dir, "dam_analysis"))


def analyse_history(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Analyse the history as of ``as_of`` and upsert into the stored per-dam analysis table.

    The stored table is ``dam_analysis`` read as its current rows (latest write per key). Only
    the ``as_of`` partition changes: the new rows replace its stored ones, and the result is the
    untouched stored partitions plus the republished one.
    """
    tables = analyse_plan.AnalysisTables(work_area(spark, "analysis"))
    columns = ["dam_id", "analysis_date", "computed_at", *AVERAGE_COLUMNS]
    stored = analysis_table.current_analysis(_t(spark, tables_dir, "dam_analysis")).select(*columns)
    same_day = F.col("analysis_date") == F.lit(as_of)
    analyse_plan.analyse(
        _t(spark, tables_dir, "dam_readings"), _t(spark, tables_dir, "dams"), as_of, tables, stored.where(same_day)
    )
    republished = tables.per_dam(spark).read().select(*columns)
    return stored.where(~same_day).unionByName(republished).select("dam_id", "analysis_date", *AVERAGE_COLUMNS)


def refresh_outdated_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the stored analyses that readings loaded afterwards have outdated.

    The new rows replace theirs in the per-dam analysis table; all others stay as they were. As they may
    fall on any day, this table is partitioned by year.
    """
    root = work_area(spark, "refreshed_analysis")
    analysis = _t(spark, tables_dir, "dam_analysis")
    outdated.recomputed_analyses(analysis, _t(spark, tables_dir, "dam_readings")).write.parquet(f"{root}/outdated")
    recomputed = spark.read.parquet(f"{root}/outdated")
    columns = ["dam_id", "analysis_date", "computed_at", *AVERAGE_COLUMNS]
    table = KeyedSummaryTable(spark, f"{root}/specific_dam_analysis", ["dam_id", "analysis_date"], partition_col="year")
    stored = analysis_table.current_analysis(analysis).select(*columns)
    refreshed = upsert_rows(stored, analyse_plan.stamped(recomputed).select(*columns), table.keys)
    table.upsert(refreshed.withColumn("year", F.year("analysis_date")))
    return recomputed


def audit_stored_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored analysis recomputed from what had been loaded when it was made; averages that differ are listed."""
    root = work_area(spark, "analysis_audit")
    analysis = _t(spark, tables_dir, "dam_analysis")
    outdated.analyses_as_known(analysis, _t(spark, tables_dir, "dam_readings")).write.parquet(f"{root}/recomputed")
    recomputed = spark.read.parquet(f"{root}/recomputed")
    outdated.differing_averages(analysis, recomputed).write.parquet(f"{root}/differing")
    return recomputed


def publish_dashboard(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Publish the dashboard's table in one step and read it back."""
    table = PublishedTable(spark, work_area(spark, "dashboard"))
    table.replace(dashboard.dashboard(
        _t(spark, tables_dir, "dams"), _t(spark, tables_dir, "dam_readings"), _t(spark, tables_dir, "dam_analysis"), as_of
    ))
    return table.read()


# ---------------------------------------------------------------- snapshots


def flatten_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per resource of the parsed responses, with positions."""
    return snapshots.distinct_resources(snapshots.flatten(_t(spark, tables_dir, "snapshot_responses")))


def rejected_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot defects that make a load fail, one row per defect, written as a quarantine."""
    rejected = snapshots.defects(_t(spark, tables_dir, "snapshot_responses"))
    path = f"{work_area(spark, 'quarantine')}/rejected_responses"
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def replace_latest_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-state table, replaced by the newest valid snapshot's rows as received."""
    path = f"{work_area(spark, 'current_state')}/latest_data"
    snapshots.latest_valid_snapshot_rows(_t(spark, tables_dir, "snapshot_responses")).write.parquet(path)
    return spark.read.parquet(path)


def snapshot_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: responses, dams, resources, distinct dams and validity."""
    return snapshots.snapshot_contents(_t(spark, tables_dir, "snapshot_responses"))


def reconcile_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot, whether the readings log holds exactly what was delivered; other keys are listed for repair."""
    root = work_area(spark, "reconciliation")
    responses = _t(spark, tables_dir, "snapshot_responses")
    reconcile.compared_deliveries(responses, _t(spark, tables_dir, "dam_readings")).write.parquet(f"{root}/compared")
    compared = spark.read.parquet(f"{root}/compared")
    compared.where(F.col("outcome") != "equal").write.parquet(f"{root}/to_repair")
    return reconcile.reconciliation(compared, responses)


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dams whose name arrives in more than one spelling."""
    return snapshots.name_variants(_t(spark, tables_dir, "snapshot_responses"))


def unparseable_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resources per shape of their date text."""
    return snapshots.date_shapes(_t(spark, tables_dir, "snapshot_responses"))


def upsert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every valid snapshot, in order, onto the stored history.

    The stored history (last writes of the readings log) carries an order below any snapshot
    write, and every row keeps its order in the store, so stored rows and snapshot writes merge
    in one upsert; re-applying any snapshot later changes nothing.
    """
    store = YearPartitionedHistory(
        spark, f"{work_area(spark, 'upsert_history')}/dam_resources",
        order=("stage", "snapshot_id", "position", "dam_index", "resource_index"),
    )
    written_by = ("snapshot_id", "position")
    stored = history.last_write_per_key(_t(spark, tables_dir, "dam_readings"), carry=written_by).select(
        "dam_id", "date", *MEASURES, F.lit(0).alias("stage"), *written_by, F.lit(None).cast("int").alias("dam_index"),
        F.lit(None).cast("int").alias("resource_index"),
    )
    writes = snapshots.snapshot_writes(_t(spark, tables_dir, "snapshot_responses")).select(
        "dam_id", "date", *MEASURES, F.lit(1).alias("stage"), "snapshot_id", "position", "dam_index", "resource_index"
    )
    store.upsert(stored.unionByName(writes))
    return store.read().select("dam_id", "date", *MEASURES)


def withdraw_faulty_snapshots(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Rebuild the history without the writes of faulty snapshots and refresh the averages.

    Lists what was taken back; the faulty snapshots are stored in a table of their own.
    """
    root = work_area(spark, "withdrawal")
    readings = _t(spark, tables_dir, "dam_readings")
    snapshots.snapshot_validity(_t(spark, tables_dir, "snapshot_responses")).where("NOT valid").write.parquet(f"{root}/withdrawn_snapshots")
    faulty = spark.read.parquet(f"{root}/withdrawn_snapshots")
    outlook.withdrawn_writes(readings, faulty).write.parquet(f"{root}/withdrawn_writes")
    withdrawn = spark.read.parquet(f"{root}/withdrawn_writes")
    store = YearPartitionedHistory(spark, f"{root}/dam_resources")
    store.upsert(readings.join(faulty, "snapshot_id", "left_anti").select(*store.columns))
    # Dams that lost all their readings keep a row of NULL averages.
    refresh_plan.refresh_averages(store, None, withdrawn, as_of, refresh_plan.AverageTables(f"{root}/summaries"))
    return withdrawn


# ---------------------------------------------------------------- exports


def history_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history as JSON lines (explicit nulls) and read it back."""
    path = exports.write_json_lines(history.last_write_per_key(_t(spark, tables_dir, "dam_readings")),
                                    work_area(spark, "export"))
    return exports.read_json_lines(spark, path)


def nest_history_to_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One API-shaped response per dam holding its whole history."""
    return exports.nest_responses(history.last_write_per_key(_t(spark, tables_dir, "dam_readings")),
                                  _t(spark, tables_dir, "dams"))


def write_history_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the history partitioned by year (staged, then published) and read it back."""
    store = YearPartitionedHistory(spark, f"{work_area(spark, 'history_by_year')}/dam_resources")
    readings = _t(spark, tables_dir, "dam_readings")
    store.upsert(history.last_write_per_key(readings, carry=["snapshot_id", "position"]))
    return store.read().select("dam_id", "date", *MEASURES, "year")


def backup_and_restore_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back up the current history as one object, then rebuild an empty store from that object alone."""
    root = work_area(spark, "backup")
    backup.write_backup(history.last_write_per_key(_t(spark, tables_dir, "dam_readings")), f"{root}/object")
    tables = load_plan.LoadTables(f"{root}/restored")
    backup.restore_backup(spark, f"{root}/object", tables)
    return load_plan.history_rows(tables, spark)


# ---------------------------------------------------------------- collection


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and dam, the fetch outcome under the retry rules, written once as the fetch log."""
    written = collect_plan.write_fetch_log(_t(spark, tables_dir, "fetch_attempts"), work_area(spark, "collect"),
                                           keep_body=False)
    return written.select("run_id", "dam_id", "outcome", "attempts", "status")


def collection_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, successes against keys to fetch, and whether the run is complete."""
    log_ = fetch.fetch_log(_t(spark, tables_dir, "fetch_attempts"), keep_body=False)
    return fetch.completeness(log_, fetch.null_catalog_keys(_t(spark, tables_dir, "dams")))


def gather_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the successful bodies in fetch order."""
    return fetch.gather(fetch.fetch_log(_t(spark, tables_dir, "fetch_attempts")))


def collect_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run collection end to end: fetch log, snapshot files, completeness; returns snapshot members."""
    outcome = collect_plan.run_collection(
        _t(spark, tables_dir, "fetch_attempts"), _t(spark, tables_dir, "dams"), work_area(spark, "collect")
    )
    return outcome.snapshot


def collect_load_analyse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collect, land, load and analyse every run in turn; returns the per-dam analysis table."""
    attempts, catalog = _t(spark, tables_dir, "fetch_attempts"), _t(spark, tables_dir, "dams")
    _, analyses = chain_plan.collect_load_analyse(attempts, catalog, work_area(spark, "chain"))
    table = analyses.per_dam(spark)
    stored = table.read() if table.exists() else spark.createDataFrame([], DAM_ANALYSIS)
    return stored.select("dam_id", "analysis_date", *AVERAGE_COLUMNS)


def resume_collection(spark: SparkSession, tables_dir: str, seconds: int = 60) -> DataFrame:
    """Finish runs cut off after ``seconds``: recorded later attempts stand for what the API answers then.

    Each run's snapshot is written from the finished log, as for a run that was never cut.
    """
    root = work_area(spark, "resume")
    attempts = _t(spark, tables_dir, "fetch_attempts")
    stored, later = resume.cut_off(attempts, seconds)
    keys = attempts.select(*resume.RUN_KEY).distinct()
    finished = resume.resume_runs(stored, keys, resume.recorded_answers(later), f"{root}/attempts")
    members = fetch.snapshot_members(collect_plan.write_fetch_log(finished, root))
    collect_plan.write_snapshot_files(members, root)
    return resume.run_outcomes(finished)


def write_snapshot_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each run's snapshot file and read the files back."""
    root = work_area(spark, "collect")
    log_ = collect_plan.write_fetch_log(_t(spark, tables_dir, "fetch_attempts"), root)
    path = collect_plan.write_snapshot_files(fetch.snapshot_members(log_), root)
    return collect_plan.read_snapshot_files(spark, path)


def fetch_retry_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and attempts used, keys settled and how many of them succeeded."""
    return fetch.retry_effectiveness(fetch.fetch_log(_t(spark, tables_dir, "fetch_attempts"), keep_body=False))


def stale_collection_keys(spark: SparkSession, tables_dir: str, last_runs: int = 3) -> DataFrame:
    """Catalog keys with no successful fetch in any of the last three collection runs."""
    return fetch.stale_keys(_t(spark, tables_dir, "fetch_attempts"), _t(spark, tables_dir, "dams"), last_runs)


def fetch_sleep_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the waiting time the retry rules impose."""
    return fetch.sleep_budget(_t(spark, tables_dir, "fetch_attempts"))


def fetch_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts by status and attempt number."""
    return fetch.status_summary(_t(spark, tables_dir, "fetch_attempts"))


def run_timings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: duration, attempts, retries, network errors."""
    return fetch.run_timings(_t(spark, tables_dir, "fetch_attempts"))


def fetch_log_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings inside successful fetch bodies, one row per resource."""
    return fetch.body_readings(_t(spark, tables_dir, "fetch_attempts"))


def fetch_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request path of every fetchable catalog key."""
    return fetch.request_paths(_t(spark, tables_dir, "dams"))


# ---------------------------------------------------------------- landing zone


def landed_object_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed write judged: loads or not, with the first failing reason; failures quarantined."""
    verdicts = landed.validate_objects(_t(spark, tables_dir, "landed_files"))
    path = f"{work_area(spark, 'quarantine')}/landed_objects"
    verdicts.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    written.where(~F.col("loads")).write.mode("errorifexists").parquet(f"{path}_failed")
    return written


def parse_snapshot_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses of every landed JSON array, with place and size; unparsed objects are quarantined."""
    responses, failed = landed.parsed_responses(_t(spark, tables_dir, "landed_files"))
    failed.write.mode("errorifexists").parquet(f"{work_area(spark, 'quarantine')}/unparsed_objects")
    return responses


def list_landing_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every object in the landing zone with size and number of writes; logs the object count."""
    listed = landed.inventory(_t(spark, tables_dir, "landed_files"))
    log.info("landing zone holds %s objects", listed.count())
    return listed


def inspect_landed_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kind of each object's current content: json, text, empty or binary."""
    return landed.content_kinds(_t(spark, tables_dir, "landed_files"))


def load_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed object in landing order; returns the resulting history."""
    tables = load_plan.LoadTables(work_area(spark, "load"))
    load_plan.load_objects(_t(spark, tables_dir, "landed_files"), tables)
    return load_plan.history_rows(tables, spark)


# ---------------------------------------------------------------- streaming


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_area(spark, name)
    return root, f"{root}/_checkpoint"


def load_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load landed objects as a file stream (checkpointed); returns the resulting history."""
    root, checkpoint = _stream_dirs(spark, "load_on_arrival")
    state = streaming.ArrivalState(root)
    query = streaming.stream_load_on_arrival(streaming.table_stream(spark, tables_dir, "landed_files"), state, checkpoint)
    streaming.run_until_drained(query)
    return load_plan.history_rows(state.load_tables, spark)


def load_and_refresh(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Stream-load landed objects onto the stored history and refresh every dam's averages after each load."""
    root, checkpoint = _stream_dirs(spark, "load_and_refresh")
    state = streaming.ArrivalState(root)
    store = state.load_tables.history(spark)
    stored = history.last_write_per_key(_t(spark, tables_dir, "dam_readings"))
    store.upsert(stored.select(
        "dam_id", "date", *MEASURES,
        *[F.lit(None).cast(t).alias(c) for c, t in zip(load_plan.LOAD_ORDER, ("timestamp", "string", "int", "int", "int"))],
    ))
    summaries = refresh_plan.AverageTables(f"{root}/summaries")
    refresh_plan.refresh_averages(store, None, _t(spark, tables_dir, "dams"), as_of, summaries)

    def refresh(written: DataFrame) -> None:
        refresh_plan.refresh_averages(store, written, None, as_of, summaries)

    query = streaming.stream_load_on_arrival(
        streaming.table_stream(spark, tables_dir, "landed_files"), state, checkpoint, after_load=refresh
    )
    streaming.run_until_drained(query)
    table = summaries.per_dam(spark).read()
    return table.where(F.col("analysis_date") == F.lit(as_of)).select("dam_id", "analysis_date", *AVERAGE_COLUMNS)


def stream_fetch_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow the attempt log as a stream and keep each run's completeness current."""
    root, checkpoint = _stream_dirs(spark, "fetch_completeness")
    null_keys = fetch.null_catalog_keys(_t(spark, tables_dir, "dams"))
    attempts = streaming.table_stream(spark, tables_dir, "fetch_attempts")
    streaming.run_until_drained(streaming.stream_fetch_completeness(attempts, null_keys, root, checkpoint))
    return streaming.completeness_table(spark, root).select("run_id", "attempted", "null_keys", "total", "ok", "complete")


def stream_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the current state equal to the newest valid snapshot as responses stream in."""
    root, checkpoint = _stream_dirs(spark, "current_state")
    tables = streaming.CurrentStateTables(root)
    responses = streaming.table_stream(spark, tables_dir, "snapshot_responses")
    streaming.run_until_drained(streaming.stream_current_state(responses, tables, checkpoint))
    streaming.publish_newest_sealed(spark, tables, seal_all=True)
    return streaming.current_state(spark, tables)


def stream_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the keyed history while the readings log streams in."""
    root, checkpoint = _stream_dirs(spark, "history_stream")
    store = YearPartitionedHistory(spark, f"{root}/dam_resources")
    readings = streaming.table_stream(spark, tables_dir, "dam_readings")
    streaming.run_until_drained(streaming.stream_history(readings, store, checkpoint))
    return store.read().select("dam_id", "date", *MEASURES)


def stream_dam_averages(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Keep every dam's trailing averages current as readings stream in."""
    root, checkpoint = _stream_dirs(spark, "average_stream")
    store = YearPartitionedHistory(spark, f"{root}/dam_resources")
    summaries = refresh_plan.AverageTables(f"{root}/summaries")
    readings = streaming.table_stream(spark, tables_dir, "dam_readings")
    catalog = _t(spark, tables_dir, "dams")
    query = streaming.stream_dam_averages(readings, catalog, as_of, store, summaries, checkpoint)
    streaming.run_until_drained(query)
    refresh_plan.finish_dam_averages(store, catalog, as_of, summaries)
    table = summaries.per_dam(spark).read()
    return table.where(F.col("analysis_date") == F.lit(as_of)).select("dam_id", "analysis_date", *AVERAGE_COLUMNS)


def stream_landing_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the landing-zone inventory current as object writes stream in."""
    root, checkpoint = _stream_dirs(spark, "landing_inventory")
    stream = streaming.table_stream(spark, tables_dir, "landed_files")
    streaming.run_until_drained(streaming.stream_landing_inventory(stream, root, checkpoint))
    return streaming.inventory_table(spark, root).select("path", "last_landed_at", "size_bytes", "writes")


def stream_low_storage_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raise an alert whenever a newly loaded snapshot shows that a dam has fallen below 20 percent full."""
    root, checkpoint = _stream_dirs(spark, "low_storage_alerts")
    readings = streaming.table_stream(spark, tables_dir, "dam_readings")
    streaming.run_until_drained(alerts.stream_low_storage_alerts(readings, root, checkpoint))
    return alerts.low_storage_alerts(spark, root)
