"""The job configuration after a log of mixed requests, applied in ``seq`` order.

Each request sees what all earlier ones did, yet nothing is applied one by one.
What a request can depend on is worked out for all requests at once:

* whether its job exists: from the job's first accepted save on;
* whether its job is deleted: by the delete or restore before it;
* whether its job's precedents hold the job itself: only those given at the
  start can, and only until the first accepted request that takes them out.

The accepted requests are then facts with a time. A precedent stands if it was
added after the last request that removed it, a field has the value of the
last request that set it. These are plain aggregations, combined in every task,
so one job may hold most of the log.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import is_blank, key, utrim
from runledger.functions.timecols import round_half_up_seconds
from runledger.operators import requests as rq

KNOWN_MODES = ("No Change", "Append", "Remove", "Replace", "Clear")


class Decisions(NamedTuple):
    """The requests that count, and all rejected ones with their reason."""

    saves: DataFrame
    states: DataFrame   # deletes and restores
    edits: DataFrame
    rejects: DataFrame


def created_jobs(defs: DataFrame, saves: DataFrame) -> DataFrame:
    """``_k`` and ``created_seq`` of the jobs that the log itself defines."""
    first = saves.groupBy("_k").agg(F.min("seq").alias("created_seq"))
    return first.join(defs.select(key("job_name").alias("_k")), "_k", "left_anti")


def edit_decisions(defs: DataFrame, edges: DataFrame, requests: DataFrame, saves: DataFrame,
                   created: DataFrame) -> DataFrame:
    """Every precedent edit with ``reject_reason`` (null when accepted).

    Rejected: blank editor, a job without definition at that time, an unknown
    mode, and a list that would hold the job itself.
    """
    selected = F.filter(F.coalesce("selected_precedents", F.array().cast("array<string>")),
                        lambda x: x.isNotNull())
    edits = (requests.where("action = 'edit_precedents'")
             .select("seq", "logged_at", "job_name", key("job_name").alias("_k"), "precedent_mode",
                     rq.distinct_ci(selected).alias("selected"), utrim("modified_by").alias("modified_by"))
             .withColumn("selects_self", F.exists("selected", lambda x: F.lower(x) == F.col("_k"))))
    known = (defs.select(key("job_name").alias("_k"), F.lit(rq.BEFORE_ALL).alias("created_seq"))
             .unionByName(created))
    mode = F.col("precedent_mode")
    valid = (~is_blank("modified_by") & F.coalesce(F.col("created_seq") < F.col("seq"), F.lit(False))
             & F.coalesce(mode.isin(*KNOWN_MODES), F.lit(False)))
    edits = edits.join(known, "_k", "left").withColumn("valid", valid)

    own_precedent = (edges.where(key("job_name") == key("precedent_job_name"))
                     .select(key("job_name").alias("_k")).distinct())
    takes_self_out = ((mode == "Clear") | ((mode == "Replace") & ~F.col("selects_self"))
                      | ((mode == "Remove") & F.col("selects_self")))
    until = (edits.where(F.col("valid") & takes_self_out).select("_k", "seq")
             .unionByName(saves.select("_k", "seq")).groupBy("_k").agg(F.min("seq").alias("until")))
    held = (own_precedent.join(until, "_k", "left")
            .select("_k", F.coalesce("until", F.lit(2 ** 63 - 1)).alias("until")))
    holds_self = F.coalesce(F.col("seq") <= F.col("until"), F.lit(False))
    self_after = (F.when(mode == "Clear", F.lit(False)).when(mode == "Replace", F.col("selects_self"))
                  .when(mode == "Append", holds_self | F.col("selects_self"))
                  .when(mode == "Remove", holds_self & ~F.col("selects_self")).otherwise(holds_self))
    reason = (F.when(is_blank("modified_by"), F.lit("blank modified_by"))
              .when(~F.coalesce(F.col("created_seq") < F.col("seq"), F.lit(False)), F.lit("unknown job"))
              .when(~F.col("valid"), F.lit("unknown precedent_mode"))
              .when(self_after, F.lit("self dependency")))
    return edits.join(held, "_k", "left").select(
        "seq", "logged_at", "job_name", "_k", "precedent_mode", "selected", "modified_by",
        reason.alias("reject_reason"))


def decide(defs: DataFrame, edges: DataFrame, requests: DataFrame, saves: DataFrame) -> Decisions:
    """Sort all requests into accepted and rejected ones; ``saves`` are the accepted
    create-or-replace requests (``requests.accepted_definition_requests``)."""
    created = created_jobs(defs, saves)
    states = rq.delete_restore_decisions(defs, requests, created)
    edits = edit_decisions(defs, edges, requests, saves, created)
    rejects = rq.definition_request_rejects(requests).select(
        "seq", F.lit("create_or_replace").alias("action"), "job_name", "reject_reason")
    for decided, action in ((states, F.col("action")), (edits, F.lit("edit_precedents"))):
        rejects = rejects.unionByName(decided.where("reject_reason IS NOT NULL")
                                      .select("seq", action.alias("action"), "job_name", "reject_reason"))
    return Decisions(saves, states.where("reject_reason IS NULL"), edits.where("reject_reason IS NULL"), rejects)


def resulting_definitions(defs: DataFrame, decisions: Decisions) -> DataFrame:
    """The definitions after all accepted requests, with the last editor of any kind."""
    rounded = round_half_up_seconds("logged_at")
    is_delete = F.col("action") == "delete"
    audits = (decisions.saves.select("_k", "seq", "last_modified_by", "last_modified_on")
              .unionByName(decisions.states.select(
                  "_k", "seq", F.col("modified_by").alias("last_modified_by"),
                  F.when(is_delete, F.col("logged_at")).otherwise(rounded).alias("last_modified_on")))
              .unionByName(decisions.edits.select("_k", "seq", F.col("modified_by").alias("last_modified_by"),
                                                  rounded.alias("last_modified_on"))))
    audit = audits.groupBy("_k").agg(
        F.max_by(F.struct("last_modified_by", "last_modified_on"), F.col("seq")).alias("audit"))
    state = decisions.states.groupBy("_k").agg(
        F.max_by(F.struct("action", "logged_at"), F.col("seq")).alias("state"))
    saved = rq.apply_definition_requests(defs, decisions.saves).withColumn("_k", key("job_name"))
    deleted = F.when(F.col("state.action") == "delete", F.to_date("state.logged_at"))
    touched = F.col("audit").isNotNull()
    return (saved.join(audit, "_k", "left").join(state, "_k", "left").select(
        "job_name", *rq.DEFINITION_FIELDS, "priority",
        F.when(F.col("state").isNotNull(), deleted).otherwise(F.col("deleted")).alias("deleted"),
        *[F.when(touched, F.col(f"audit.{c}")).otherwise(F.col(c)).alias(c)
          for c in ("last_modified_by", "last_modified_on")]))


def resulting_edges(defs: DataFrame, edges: DataFrame, decisions: Decisions) -> DataFrame:
    """The precedence edges after all accepted requests.

    Jobs whose precedents no request set keep their edges as they are. The
    edges of the others have the job's spelling in ``defs``, the resulting
    definitions, and each precedent once, in the spelling it was first added with.
    """
    mode = F.col("precedent_mode")
    lists = (decisions.saves.select("_k", "seq", F.lit("Replace").alias("precedent_mode"),
                                    rq.precedent_list(F.col("precedent_job_names")).alias("names"))
             .unionByName(decisions.edits.select("_k", "seq", "precedent_mode", F.col("selected").alias("names"))))
    edited = lists.groupBy("_k").agg(
        F.max(F.when(mode.isin("Replace", "Clear"), F.col("seq"))).alias("reset"))
    given = (edges.withColumn("_k", key("job_name")).join(edited.where("reset IS NULL"), "_k", "left_semi")
             .groupBy("_k", key("precedent_job_name").alias("name_key"))
             .agg(F.min("precedent_job_name").alias("name")))
    current = (lists.where(mode.isin("Append", "Remove", "Replace")).join(edited, "_k")
               .where("reset IS NULL OR seq >= reset")
               .select("_k", "seq", (mode != "Remove").alias("adds"), F.explode("names").alias("name"))
               .withColumn("name_key", F.lower("name")))
    added = (current.where("adds").select("_k", "name_key", "name", "seq")
             .unionByName(given.withColumn("seq", F.lit(rq.BEFORE_ALL))))
    removed = current.where("NOT adds").groupBy("_k", "name_key").agg(F.max("seq").alias("removed"))
    standing = (added.join(removed, ["_k", "name_key"], "left").where("removed IS NULL OR seq > removed")
                .groupBy("_k", "name_key").agg(F.min_by("name", "seq").alias("precedent_job_name")))
    names = defs.select(key("job_name").alias("_k"), "job_name")
    untouched = edges.withColumn("_k", key("job_name")).join(edited, "_k", "left_anti")
    return (untouched.select("job_name", "precedent_job_name")
            .unionByName(standing.join(names, "_k").select("job_name", "precedent_job_name")))
