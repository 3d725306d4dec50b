"""Requests from the configuration report: validation, definition upserts,
precedent edits, soft delete / restore, and run-now resolution.

Requests arrive as rows with a ``seq`` (the call order) and an ``action``.
Text fields are trimmed of Unicode white space before use, names match
ignoring case, and every output of one batch is derived from the same set
of accepted rows, so a replay of the batch reproduces all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import is_blank, key, utrim
from runledger.functions.ranking import global_rank
from runledger.functions.timecols import round_half_up_seconds
from runledger.operators.reports import pivot_config

REQUIRED_FIELDS = ("job_name", "workspace_id", "workspace_name", "object_type", "object_id",
                   "object_name", "modified_by")
DEFINITION_FIELDS = ("workspace_id", "workspace_name", "object_type", "object_id", "object_name")
DEFINITION_COLUMNS = ["job_name", "workspace_id", "workspace_name", "object_type", "object_id",
                      "object_name", "priority", "deleted", "last_modified_by",
                      "last_modified_on"]
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
#: Stands for the time before the first request.
BEFORE_ALL = -(2 ** 63)


def _action(requests: DataFrame, *actions: str) -> DataFrame:
    return requests.where(F.col("action").isin(*actions))


def distinct_ci(arr: Column) -> Column:
    """Drop later repeats ignoring case, keeping the first spelling and order."""
    return F.filter(arr, lambda x, i: ~F.exists(F.slice(arr, 1, i),
                                                lambda y: F.lower(y) == F.lower(x)))


def _sorted_ci(arr: Column) -> Column:
    """Sort ignoring case, ties by code point."""
    pairs = F.sort_array(F.transform(arr, lambda x: F.struct(F.lower(x).alias("k"),
                                                             x.alias("v"))))
    return F.transform(pairs, lambda s: s["v"])


# ---- precedent lists -------------------------------------------------------------

def precedent_list(text) -> Column:
    """Pipe-delimited text -> trimmed names without blanks or case-insensitive repeats."""
    pieces = F.transform(F.split(F.coalesce(text, F.lit("")), r"\|"), utrim)
    return distinct_ci(F.filter(pieces, lambda x: x != F.lit("")))


def parsed_precedents(requests: DataFrame) -> DataFrame:
    """One row per kept precedent name of each create-or-replace request."""
    return (_action(requests, "create_or_replace")
            .select("seq", F.posexplode(precedent_list(F.col("precedent_job_names"))))
            .select("seq", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("col").alias("precedent_job_name")))


# ---- validation --------------------------------------------------------------------

def _reject_reason() -> Column:
    """The first rule that a create-or-replace request breaks, else null."""
    prio = utrim("priority")
    prio_ok = prio.rlike(_INTEGER_TEXT) & prio.try_cast("int").isNotNull()
    name_k = F.lower(utrim("job_name"))
    self_dep = F.exists(precedent_list(F.col("precedent_job_names")),
                        lambda x: F.lower(x) == name_k)
    blank = [F.when(is_blank(field), F.lit(f"blank {field}")) for field in REQUIRED_FIELDS]
    return F.coalesce(*blank,
                      F.when(~F.coalesce(prio_ok, F.lit(False)), F.lit("priority must be an integer")),
                      F.when(self_dep, F.lit("self dependency")))


def definition_request_rejects(requests: DataFrame) -> DataFrame:
    """Create-or-replace requests that break a rule, with the first rule broken."""
    return (_action(requests, "create_or_replace")
            .select("seq", "job_name", _reject_reason().alias("reject_reason"))
            .where(F.col("reject_reason").isNotNull()))


def accepted_definition_requests(requests: DataFrame) -> DataFrame:
    """Valid create-or-replace requests with trimmed fields, integer priority,
    the edit time rounded to the second, and the key ``_k``."""
    ok = _action(requests, "create_or_replace").where(_reject_reason().isNull())
    return ok.select(
        "seq", "logged_at", "update_priority", "precedent_job_names",
        utrim("job_name").alias("job_name"),
        *[utrim(f).alias(f) for f in DEFINITION_FIELDS],
        utrim("priority").try_cast("int").alias("priority"),
        utrim("modified_by").alias("last_modified_by"),
        round_half_up_seconds("logged_at").alias("last_modified_on"),
    ).withColumn("_k", key("job_name"))


def apply_definition_requests(defs: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert accepted requests into the definitions in ``seq`` order.

    A new job is inserted with its first request's name and priority; every
    request updates the item fields and audit columns; priority changes only
    when ``update_priority`` is not false. Existing spelling and ``deleted``
    stay.
    """
    updates_prio = F.coalesce(F.col("update_priority"), F.lit(True))
    agg = accepted.groupBy("_k").agg(
        F.min_by(F.struct("job_name", "priority"), F.col("seq")).alias("first"),
        F.max_by(F.struct(*DEFINITION_FIELDS, "last_modified_by", "last_modified_on"),
                 F.col("seq")).alias("last"),
        F.max_by("priority", F.when(updates_prio, F.col("seq"))).alias("_prio"),
        F.max(F.when(updates_prio, F.col("seq"))).alias("_prio_seq"))
    cur = defs.withColumn("_k", key("job_name")).withColumn("_cur", F.lit(True))
    j = cur.join(agg, "_k", "full_outer")
    has = F.coalesce(F.col("_cur"), F.lit(False))
    seen = F.col("last").isNotNull()
    new_prio = F.when(F.col("_prio_seq").isNotNull(), F.col("_prio"))
    priority = (F.when(~seen, F.col("priority"))
                .when(has, F.coalesce(new_prio, F.col("priority")))
                .otherwise(F.coalesce(new_prio, F.col("first.priority"))))

    def item(c):
        return F.when(seen, F.col(f"last.{c}")).otherwise(F.col(c)).alias(c)

    return j.select(
        F.when(has, F.col("job_name")).otherwise(F.col("first.job_name")).alias("job_name"),
        *[item(c) for c in DEFINITION_FIELDS],
        priority.cast("int").alias("priority"),
        F.when(has, F.col("deleted")).alias("deleted"),
        item("last_modified_by"), item("last_modified_on"))


def replace_precedents(edges: DataFrame, accepted: DataFrame) -> DataFrame:
    """Edges after each saved job's precedent list replaced its edges.

    Only the last accepted request per job decides the job's final edges;
    edges of other jobs stay.
    """
    last = accepted.groupBy("_k").agg(
        F.max_by(F.struct("job_name", "precedent_job_names"), F.col("seq")).alias("r"))
    added = last.select(F.col("r.job_name").alias("job_name"),
                        F.explode(precedent_list(F.col("r.precedent_job_names")))
                        .alias("precedent_job_name"))
    kept = (edges.withColumn("_k", key("job_name")).join(last.select("_k"), "_k", "left_anti")
            .select("job_name", "precedent_job_name"))
    return kept.unionByName(added)


def tag_jobs(jobs: DataFrame, accepted: DataFrame, job_type: str = "Fabric") -> DataFrame:
    """Latest state after saved jobs are tagged: ``job_type`` set and ``object_type``
    from the request; a job without a state row gets a stub row."""
    agg = accepted.groupBy("_k").agg(
        F.min_by("job_name", F.col("seq")).alias("_first_name"),
        F.max_by("object_type", F.col("seq")).alias("_ot"))
    cur = jobs.distinct().withColumn("_k", key("job_name")).withColumn("_cur", F.lit(True))
    j = cur.join(agg, "_k", "full_outer")
    has = F.coalesce(F.col("_cur"), F.lit(False))
    tagged = F.col("_first_name").isNotNull()
    return j.select(
        "execution_id",
        F.when(has, F.col("job_name")).otherwise(F.col("_first_name")).alias("job_name"),
        "start_time", "end_time", "result", "error_message", "created_at",
        F.when(tagged, F.lit(job_type)).otherwise(F.col("job_type")).alias("job_type"),
        F.when(tagged, F.col("_ot")).otherwise(F.col("object_type")).alias("object_type"))


# ---- precedent edits from the report --------------------------------------------------

def edited_lists(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """``new_list`` per edit request, from its mode and selection.

    ``No Change`` keeps the current list, ``Append`` adds the selection,
    ``Remove`` takes it away, ``Replace`` uses it, ``Clear`` empties; an
    unknown mode gives null. Names compare ignoring case, the current
    spelling wins, and the list is sorted ignoring case.
    """
    current = (edges.groupBy(key("job_name").alias("_k"))
               .agg(F.sort_array(F.collect_list("precedent_job_name")).alias("_cur")))
    req = _action(requests, "edit_precedents").withColumn("_k", key("job_name"))
    j = req.join(current, "_k", "left")
    cur = F.coalesce(F.col("_cur"), F.array().cast("array<string>"))
    sel = F.filter(F.coalesce(F.col("selected_precedents"), F.array().cast("array<string>")),
                   lambda x: x.isNotNull())
    removed = F.filter(cur, lambda x: ~F.exists(sel, lambda y: F.lower(y) == F.lower(x)))
    mode = F.col("precedent_mode")
    result = (F.when(mode == "No Change", distinct_ci(cur))
              .when(mode == "Append", distinct_ci(F.concat(cur, sel)))
              .when(mode == "Remove", distinct_ci(removed))
              .when(mode == "Replace", distinct_ci(sel))
              .when(mode == "Clear", F.array().cast("array<string>")))
    return j.select("seq", "job_name", "_k", "precedent_mode", _sorted_ci(result).alias("new_list"))


def edit_precedents(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """The list of ``edited_lists`` joined by '|'."""
    return edited_lists(edges, requests).select(
        "seq", "job_name", "precedent_mode", F.array_join("new_list", "|").alias("new_precedents"))


# ---- soft delete and restore -----------------------------------------------------------

def delete_restore_decisions(defs: DataFrame, requests: DataFrame,
                             created: DataFrame | None = None) -> DataFrame:
    """Every delete/restore request with ``reject_reason`` (null when accepted).

    ``created`` (``_k``, ``created_seq``) names jobs that have no definition in
    ``defs`` but get one from the request ``created_seq`` on.

    Rejected: blank name or editor, unknown job, delete of a deleted job,
    restore of an active job. The state a request sees is its job's state
    after the previous valid request of the same job: a delete always leaves
    the job deleted and a restore always leaves it active, accepted or not.

    The previous request is found without a per-job window: valid requests
    are ranked 1..n over (job, seq) with a distributed ranking and each row is
    joined to rank - 1, an equi-join on a unique integer that spreads evenly
    however many requests one job has.
    """
    req = (_action(requests, "delete", "restore")
           .select("seq", "logged_at", "action", utrim("job_name").alias("job_name"),
                   utrim("modified_by").alias("modified_by"))
           .withColumn("_k", F.lower("job_name")))
    known = defs.select(key("job_name").alias("_k"), F.col("deleted").alias("_d0"),
                        F.lit(BEFORE_ALL).alias("_since"))
    if created is not None:
        known = known.unionByName(created.select(
            "_k", F.lit(None).cast("date").alias("_d0"), F.col("created_seq").alias("_since")))
    j = req.join(known, "_k", "left")
    blank_name = is_blank("job_name")
    blank_by = is_blank("modified_by")
    is_known = F.coalesce(F.col("_since") < F.col("seq"), F.lit(False))
    valid = j.where(~blank_name & ~blank_by & is_known)
    invalid = j.where(~(~blank_name & ~blank_by & is_known))
    ranked = global_rank(valid, [F.col("_k").asc(), F.col("seq").asc()], "_r")
    previous = ranked.select((F.col("_r") + 1).alias("_r"), F.col("_k").alias("_pk"),
                             F.col("action").alias("_pa"))
    prev = F.when(F.col("_pk") == F.col("_k"), F.col("_pa"))
    was_deleted = (F.when(prev == "delete", F.lit(True)).when(prev == "restore", F.lit(False))
                   .otherwise(F.col("_d0").isNotNull()))
    state_reason = (F.when((F.col("action") == "delete") & was_deleted,
                           F.lit("job already deleted"))
                    .when((F.col("action") == "restore") & ~was_deleted,
                          F.lit("job not deleted")))
    decided = ranked.join(previous, "_r", "left").select(
        "seq", "logged_at", "action", "job_name", "modified_by", "_k",
        state_reason.alias("reject_reason"))
    rejected = invalid.select(
        "seq", "logged_at", "action", "job_name", "modified_by", "_k",
        F.when(blank_name, F.lit("blank job_name"))
        .when(blank_by, F.lit("blank modified_by"))
        .otherwise(F.lit("unknown job")).alias("reject_reason"))
    return decided.unionByName(rejected)


def apply_delete_restore(defs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Definitions after the accepted deletes and restores; only each job's last
    accepted request decides its final state."""
    acc = decisions.where(F.col("reject_reason").isNull())
    last = acc.groupBy("_k").agg(
        F.max_by(F.struct("action", "logged_at", "modified_by"), F.col("seq")).alias("r"))
    cur = defs.withColumn("_k", key("job_name"))
    j = cur.join(last, "_k", "left")
    seen = F.col("r").isNotNull()
    is_delete = F.col("r.action") == "delete"
    return j.select(
        "job_name", "workspace_id", "workspace_name", "object_type", "object_id", "object_name",
        "priority",
        F.when(seen, F.when(is_delete, F.to_date("r.logged_at"))).otherwise(F.col("deleted"))
        .alias("deleted"),
        F.when(seen, F.col("r.modified_by")).otherwise(F.col("last_modified_by"))
        .alias("last_modified_by"),
        F.when(seen, F.when(is_delete, F.col("r.logged_at"))
               .otherwise(round_half_up_seconds("r.logged_at")))
        .otherwise(F.col("last_modified_on")).alias("last_modified_on"))


# ---- run now -------------------------------------------------------------------------

def on_demand_requests(requests: DataFrame, defs: DataFrame, config: DataFrame) -> DataFrame:
    """Resolve run-now requests to the item to launch or a rejection reason.

    The launch pipeline's workspace comes from configuration as a scalar
    subquery over the one-row settings pivot.
    """
    req = (_action(requests, "run_now")
           .select("seq", utrim("job_name").alias("job_name"),
                   utrim("modified_by").alias("_by"))
           .withColumn("_k", F.lower("job_name")))
    known = defs.select(key("job_name").alias("_k"), "workspace_id", "object_id", "object_type",
                        "deleted", F.lit(True).alias("_known"))
    j = req.join(known, "_k", "left")
    reason = (F.when(is_blank("job_name"), F.lit("blank job_name"))
              .when(is_blank("_by"), F.lit("blank modified_by"))
              .when(F.col("_known").isNull(), F.lit("unknown job"))
              .when(F.col("deleted").isNotNull(), F.lit("deleted job")))
    ws = pivot_config(config).select("pipeline_workspace_name").scalar()
    ok = reason.isNull()
    return j.select(
        "seq", "job_name",
        F.when(ok, F.col("workspace_id")).alias("workspace_id"),
        F.when(ok, F.col("object_id")).alias("object_id"),
        F.when(ok, F.col("object_type")).alias("object_type"),
        ws.alias("pipeline_workspace_name"),
        reason.alias("reject_reason"))
