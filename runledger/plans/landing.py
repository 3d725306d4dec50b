"""Jobs over landed API pages: catalog and lineage loads, their reports, the
quarantine of unreadable bodies, run-history ingestion and the refresh wave.

Loads write their snapshot into a fresh folder of the shared work area and
return what was written. The catalog keeps its previous snapshot when a
harvest finds no item; lineage always writes, a typed empty table included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger import schemas
from runledger.operators import catalog as cat
from runledger.operators import freshness as fr
from runledger.operators import lineage as lin
from runledger.operators import observations as obs
from runledger.operators.graph import materialize
from runledger.plans.changes import observation_batch
from runledger.plans.cycle import AS_OF, THROTTLE_LIMIT
from runledger.session import run_dir
from runledger.sources import payloads
from runledger.sources.sinks import append_rows, read_back, read_snapshot, write_snapshot, write_table
from runledger.sources.tables import TableSet


# ---- catalog ---------------------------------------------------------------------

def _catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.build_catalog(cat.listing_rows(TableSet(spark, base_dir).landed_payloads))


def listing_elements(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.listing_elements(TableSet(spark, base_dir).landed_payloads)


def workspace_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.workspace_list(cat.listing_rows(TableSet(spark, base_dir).landed_payloads))


def load_catalog(spark: SparkSession, payload_table: DataFrame, snapshot_root: str
                 ) -> DataFrame:
    """Build the catalog from landed pages and publish it as the next version of
    the snapshot at ``snapshot_root``; an empty harvest publishes nothing, so
    the previous version stays current. Returns the current catalog, which is
    empty before the first item is found."""
    built = cat.build_catalog(cat.listing_rows(payload_table))
    write_snapshot(built, snapshot_root, keep_previous_if_empty=True)
    current = read_snapshot(spark, snapshot_root, schemas.CATALOG)
    return spark.createDataFrame([], schemas.CATALOG) if current is None else current


def catalog_load(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'catalog')}/catalog"
    return load_catalog(spark, TableSet(spark, base_dir).landed_payloads, path)


def items_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.items_by_type(_catalog(spark, base_dir))


def candidate_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.candidate_items(_catalog(spark, base_dir))


def picker_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog items that can still be added as refresh jobs."""
    return cat.picker_items(_catalog(spark, base_dir), TableSet(spark, base_dir).refresh_jobs)


def picker_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The picker's type and workspace lists before and after each choice in the other."""
    return cat.picker_filters(picker_items(spark, base_dir))


def registered_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.registered_items(_catalog(spark, base_dir), TableSet(spark, base_dir).refresh_jobs)


def resolve_item_names(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    return cat.resolve_item_names(t.refresh_jobs, cat.listing_rows(t.landed_payloads))


# ---- lineage ---------------------------------------------------------------------

def _scans(spark: SparkSession, base_dir: str) -> DataFrame:
    return lin.scans(TableSet(spark, base_dir).landed_payloads)


def datasource_instances(spark: SparkSession, base_dir: str) -> DataFrame:
    return lin.datasource_instances(_scans(spark, base_dir))


def datasource_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return lin.datasource_descriptions(datasource_instances(spark, base_dir))


def scan_usages(spark: SparkSession, base_dir: str) -> DataFrame:
    return lin.scan_usages(_scans(spark, base_dir))


def load_lineage(spark: SparkSession, payload_table: DataFrame, catalog: DataFrame,
                 snapshot_root: str) -> DataFrame:
    """Flatten scans into the lineage table and publish it as the next version
    of the snapshot at ``snapshot_root`` (a typed, empty version when no usage
    is found)."""
    scans = lin.scans(payload_table)
    described = lin.datasource_descriptions(lin.datasource_instances(scans))
    rows = lin.lineage(lin.scan_usages(scans), described, catalog)
    write_snapshot(rows, snapshot_root)
    return read_snapshot(spark, snapshot_root, schemas.JOB_SOURCES)


def lineage_load(spark: SparkSession, base_dir: str) -> DataFrame:
    t = TableSet(spark, base_dir)
    catalog = cat.build_catalog(cat.listing_rows(t.landed_payloads))
    return load_lineage(spark, t.landed_payloads, catalog, f"{run_dir(spark, 'lineage')}/sources")


def reload_sources_copy(spark: SparkSession, sources: DataFrame, copy_root: str) -> DataFrame:
    """Truncate-and-copy: the next version of the database copy holds exactly the
    source rows, columns mapped by name and cut to the declared lengths."""
    write_snapshot(lin.fit_source_lengths(sources), copy_root)
    return read_snapshot(spark, copy_root, schemas.JOB_SOURCES)


def reload_job_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return reload_sources_copy(spark, TableSet(spark, base_dir).refresh_job_sources,
                               f"{run_dir(spark, 'sources-copy')}/refresh_job_sources")


def normalize_column_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column names for every connection-detail key seen in the scans."""
    instances = lin.scans(TableSet(spark, base_dir).landed_payloads).select(
        F.explode(F.concat(F.coalesce("s.datasourceInstances", lin.empty_instances()),
                           F.coalesce("s.misconfiguredDatasourceInstances",
                                      lin.empty_instances())))
        .alias("i"))
    keys = instances.select(F.explode(F.map_keys("i.connectionDetails")).alias("raw_name"))
    return cat.normalize_column_names(keys)


def malformed_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unreadable landed bodies, also written next to the loaded tables."""
    t = TableSet(spark, base_dir)
    path = f"{run_dir(spark, 'quarantine')}/malformed_payloads"
    write_table(payloads.malformed_payloads(t.landed_payloads, t.history_responses), path)
    return read_back(spark, path)


# ---- run-history responses ----------------------------------------------------------

def latest_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.latest_runs(TableSet(spark, base_dir).history_responses)


def append_attempt_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the audit rows of every landed response to the attempt log's work
    copy, as a wave does, and return the rows that were appended."""
    t = TableSet(spark, base_dir)
    cutoff = fr.cutoff_instant(fr.current_cutoff(t.control_requests, AS_OF))
    runs = obs.latest_runs(t.history_responses, keep_body=True)
    return append_attempts(spark, runs, t.refresh_attempt_log, cutoff,
                           f"{run_dir(spark, 'attempts')}/refresh_attempt_log")


def append_attempts(spark: SparkSession, runs: DataFrame, log: DataFrame, cutoff, log_path: str
                    ) -> DataFrame:
    """Append the audit rows of ``runs`` to the log's folder; ids continue from ``log``.

    Files already in the folder are left as they are. Returns the new rows.
    """
    last = log.agg(F.coalesce(F.max("attempt_log_id"), F.lit(0))).first()[0]
    append_rows(obs.attempt_log_rows(runs, log, cutoff), log_path)
    return read_back(spark, log_path, schemas.ATTEMPT_LOG).where(F.col("attempt_log_id") > last)


def run_wave(spark: SparkSession, tables: TableSet, out_root: str, batch_id, now=AS_OF,
             log_path: str | None = None) -> DataFrame:
    """One refresh wave: landed responses -> observations -> merged history and
    state (written under ``out_root``) -> ready jobs in launch order.

    Audit rows for the responses are appended to ``log_path`` when given.
    """
    # Bodies are parsed once; the history merge, the state merge and the
    # audit rows all read the written result.
    runs = materialize(obs.latest_runs(tables.history_responses, keep_body=True))
    feed = obs.as_observations(runs)
    executions = observation_batch(spark, tables.executions, tables.jobs, feed, out_root, batch_id)["executions"]
    cutoff = fr.cutoff_instant(fr.current_cutoff(tables.control_requests, now))
    if log_path is not None:
        append_rows(obs.attempt_log_rows(runs, tables.refresh_attempt_log, cutoff), log_path)
    stats = materialize(fr.cycle_stats(executions, cutoff))
    pending = fr.pending_jobs(tables.refresh_jobs, stats)
    unblocked = fr.unblocked_jobs(pending, tables.refresh_job_precedence, stats)
    flagged = fr.flag_sharepoint(unblocked, tables.refresh_job_sources)
    return fr.ordered_backlog(fr.ready_jobs(flagged, THROTTLE_LIMIT))


def refresh_wave(spark: SparkSession, base_dir: str) -> DataFrame:
    root = run_dir(spark, "wave")
    return run_wave(spark, TableSet(spark, base_dir), root, 0,
                    log_path=f"{root}/refresh_attempt_log")
