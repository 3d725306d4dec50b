"""The dependency graph: integrity, counts, reachability, cycles and the tree.

Edges read "``job_name`` depends on ``precedent_job_name``". Names compare
ignoring case, so every walk runs over lower-cased arcs made distinct first
(edges differing only in case count once). Walks are breadth-first and
semi-naive: each level joins only the newly reached frontier with the arcs
and drops pairs already known, so every level costs the size of its own
frontier. Each level is written with ``checkpoint()`` into the shared work
folder, which cuts the lineage and lets a lost executor recompute one level
instead of the whole walk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from runledger.functions.columns import key
from runledger.functions.ranking import global_rank
from runledger.session import work_dir

TREE_INDENT = "  · "
PATH_SEPARATOR = " > "


class DepthLimitExceeded(RuntimeError):
    """A dependency path is deeper than the allowed maximum."""


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_counted(df: DataFrame, count: Column | None = None) -> tuple[DataFrame, int]:
    """``materialize`` that also returns the row count, or another count given as
    an aggregate, observed while writing (no second job to test for emptiness)."""
    work_dir(df.sparkSession)
    seen = Observation()
    rows = F.count(F.lit(1)) if count is None else count
    written = df.observe(seen, rows.alias("rows")).checkpoint(eager=True)
    return written, int(seen.get["rows"])


def materialize_measured(df: DataFrame) -> tuple[DataFrame, int, int]:
    """``materialize`` that also returns the row count and the rows' size in
    bytes (as compact JSON, an upper bound of their in-memory size), both
    observed while writing."""
    work_dir(df.sparkSession)
    seen = Observation()
    size = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    written = df.observe(seen, F.count(F.lit(1)).alias("rows"),
                         F.coalesce(F.sum(size), F.lit(0)).alias("bytes")).checkpoint(eager=True)
    metrics = seen.get
    return written, int(metrics["rows"]), int(metrics["bytes"])


def broadcast_limit(spark) -> int:
    """The session's broadcast threshold in bytes (0 when broadcasting is off)."""
    threshold = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760"))
    units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30}
    text = threshold.strip().lower().rstrip("b")
    try:
        if text and text[-1] in units:
            return max(int(float(text[:-1]) * units[text[-1]]), 0)
        return max(int(text), 0)
    except ValueError:
        return 10 << 20


class JoinSides:
    """How the joins of a repeated step get their smaller side.

    A broadcast passes through the driver, and a walk of many levels joins in
    each of them. So sides are broadcast only while all of them together stay
    under the session's broadcast threshold. After that the joins shuffle.
    """

    def __init__(self, spark):
        self.left = broadcast_limit(spark)

    def of(self, size: int) -> Callable[[DataFrame], DataFrame]:
        """What to apply to the sides of one level, which hold ``size`` bytes together."""
        if size > self.left:
            return shuffled
        self.left -= size
        return F.broadcast


def shuffled(side: DataFrame) -> DataFrame:
    """``side`` for a join that must shuffle, however small it turns out to be."""
    return side.hint("merge")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---- arcs -------------------------------------------------------------------

def downward_arcs(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` arcs from precedent to dependent, lower-cased."""
    return edges.select(key("precedent_job_name").alias("src"),
                        key("job_name").alias("dst")).distinct()


def upward_arcs(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` arcs from dependent to precedent, lower-cased."""
    return edges.select(key("job_name").alias("src"),
                        key("precedent_job_name").alias("dst")).distinct()


# ---- integrity and counts ----------------------------------------------------

def orphan_edges(edges: DataFrame, defs: DataFrame) -> DataFrame:
    """Distinct dependent names (exact text) with no definition, and their edge count."""
    known = defs.select(key("job_name").alias("_k")).distinct()
    return (edges.groupBy("job_name").agg(F.count(F.lit(1)).alias("edge_count"))
            .withColumn("_k", key("job_name"))
            .join(known, "_k", "left_anti").select("job_name", "edge_count"))


def integrity_report(orphans: DataFrame) -> DataFrame:
    """One row: the orphan count with the report's title, subtitle and problem text."""
    n = F.col("unmapped")
    shown = F.format_number(n, 0)
    title = F.concat(shown, F.lit(" job_name not mapped in refresh_job_precedence"))
    return (orphans.agg(F.count(F.lit(1)).alias("unmapped"))
            .select("unmapped", title.alias("title"),
                    F.concat(shown, F.lit(" values missing in refresh_jobs")).alias("subtitle"),
                    n.alias("total_unmapped"),
                    F.when(n == 0, F.lit("")).otherwise(F.concat(title, F.lit("\n")))
                    .alias("problems")))


def precedent_counts(defs: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges per definition: ``precedent_count`` (null when none) and zero-filled."""
    counts = edges.groupBy(key("job_name").alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return (defs.withColumn("_k", key("job_name")).join(counts, "_k", "left")
            .select("job_name", F.col("_n").alias("precedent_count"),
                    F.coalesce(F.col("_n"), F.lit(0)).alias("precedent_count_all")))


def precedent_name_lists(defs: DataFrame, edges: DataFrame) -> DataFrame:
    """Direct precedents per definition, sorted ignoring case (ties by code point),
    as a pipe list ('' when none) and a line-feed list ('No precedents' when none)."""
    lists = (edges.groupBy(key("job_name").alias("_k"))
             .agg(F.sort_array(F.collect_list(
                 F.struct(key("precedent_job_name").alias("lk"),
                          F.col("precedent_job_name").alias("name")))).alias("_s"))
             .select("_k", F.transform("_s", lambda s: s["name"]).alias("_names")))
    joined = defs.withColumn("_k", key("job_name")).join(lists, "_k", "left")
    names = F.coalesce(F.col("_names"), F.array().cast("array<string>"))
    return joined.select(
        "job_name",
        F.array_join(names, "|").alias("precedents_pipe"),
        F.when(F.size(names) == 0, F.lit("No precedents"))
        .otherwise(F.array_join(names, "\n")).alias("precedents_display"))


def job_overview(defs: DataFrame, edges: DataFrame) -> DataFrame:
    """The definitions grid: precedent count, deletion text and audit columns."""
    counts = precedent_counts(defs, edges).select(
        "job_name", F.col("precedent_count_all").alias("precedent_count"))
    return (defs.join(counts, "job_name", "left")
            .select("job_name", "priority", "object_type", "object_name", "workspace_name",
                    F.coalesce(F.col("precedent_count"), F.lit(0)).alias("precedent_count"),
                    F.date_format("deleted", "yyyy-MM-dd").alias("deleted_text"),
                    F.when(F.col("deleted").isNull(), F.lit("Can be deleted"))
                    .alias("can_be_deleted"),
                    "last_modified_by", "last_modified_on")
            .orderBy(F.col("deleted_text").asc_nulls_first(), F.lower("job_name"), "job_name"))


# ---- reachability -------------------------------------------------------------

def walk(start: DataFrame, arcs: DataFrame, max_steps: int | None = None,
         start_distance: int = 1) -> DataFrame:
    """Extend ``(src, dst)`` start pairs along ``(src, dst)`` arcs; returns
    ``(src, dst, distance)`` with the start pairs at ``start_distance``.

    Breadth-first and semi-naive: each level joins only the pairs found in the
    previous level and keeps those not seen before, so every pair appears once,
    at its smallest distance. ``src`` may be any column type (a name, a struct).
    The distance is constant within a level, so pairs are de-duplicated on
    ``(src, dst)`` alone. The arcs are written once, so that no level computes
    them again. The size of each level is measured while it is written and
    decides how the next one joins.
    """
    frontier, found, size = materialize_measured(start.select("src", "dst").distinct())
    levels = [(frontier, start_distance)]
    steps, reached = 0, size
    next_arcs = materialize(arcs.select(F.col("src").alias("mid"), F.col("dst").alias("next")))
    sides = JoinSides(start.sparkSession)
    while max_steps is None or steps < max_steps:
        known = _union_all([lv.select("src", "dst") for lv, _ in levels])
        side = sides.of(size + reached)
        grown = (next_arcs.join(side(frontier.select("src", F.col("dst").alias("mid"))), "mid")
                 .select("src", F.col("next").alias("dst"))
                 .distinct()
                 .join(side(known), ["src", "dst"], "left_anti"))
        frontier, found, size = materialize_measured(grown)
        steps += 1
        if found == 0:
            break
        reached += size
        levels.append((frontier, start_distance + steps))
    return _union_all([lv.withColumn("distance", F.lit(d)) for lv, d in levels])


def reachable_pairs(arcs: DataFrame, sources: DataFrame | None = None,
                    max_steps: int | None = None) -> DataFrame:
    """``(src, dst, distance)`` for every node ``dst`` reachable from ``src`` in
    one or more steps, with the fewest steps. ``sources`` (column ``src``)
    restricts the starting nodes. A node on a cycle reaches itself.
    """
    start = arcs if sources is None else arcs.join(sources.select("src").distinct(), "src",
                                                   "left_semi")
    steps = None if max_steps is None else max_steps - 1
    return walk(start, arcs, steps, start_distance=1)


def numbered_nodes(names: DataFrame) -> DataFrame:
    """Each distinct ``node`` with the place of its bit: a ``block`` of 64 nodes and a ``bit`` in it."""
    ids = global_rank(names.select("node").distinct(), [F.col("node").asc()], "_id")
    bit = F.expr("shiftleft(1L, _id % 64)")
    return materialize(ids.select("node", F.shiftright("_id", 6).alias("block"), bit.alias("bit")))


def reached_sets(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    """All nodes that each ``node`` reaches in one or more steps, as ``bits`` per ``block``.

    ``nodes`` comes from ``numbered_nodes`` and holds every end of an arc. One
    row stands for up to 64 reached nodes, so no table of all pairs is made.
    Each step passes on only the bits that the step before it added; cycles
    need no care.
    """
    arcs = materialize(arcs.select("src", "dst"))
    first = (arcs.join(nodes.withColumnRenamed("node", "dst"), "dst")
             .groupBy(F.col("src").alias("node"), "block").agg(F.bit_or("bit").alias("bits")))
    known, grown = materialize_counted(first.withColumn("added", F.col("bits")))
    while grown:
        offers = (arcs.join(known.where("added != 0").select(F.col("node").alias("dst"), "block", "added"), "dst")
                  .groupBy(F.col("src").alias("node"), "block").agg(F.bit_or("added").alias("offer")))
        had, offer = F.coalesce("bits", F.lit(0)), F.coalesce("offer", F.lit(0))
        known, grown = materialize_counted(
            known.drop("added").join(offers, ["node", "block"], "full_outer")
            .select("node", "block", had.bitwiseOR(offer).alias("bits"),
                    offer.bitwiseAND(F.bitwise_not(had)).alias("added")),
            F.count_if(F.col("added") != 0))
    return known.select("node", "block", "bits")


def downstream_counts(defs: DataFrame, edges: DataFrame) -> DataFrame:
    """Per definition: distinct direct dependents and all names reachable downstream
    (defined or not, excluding the job itself even on a cycle)."""
    arcs = downward_arcs(edges)
    direct = arcs.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("direct_count"))
    nodes = numbered_nodes(arcs.select(F.explode(F.array("src", "dst")).alias("node")))
    others = F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("bit", F.lit(0))))
    reach = (reached_sets(arcs, nodes).join(nodes, ["node", "block"], "left")
             .groupBy("node").agg(F.sum(F.bit_count(others)).alias("downstream_count")))
    keyed = defs.select("job_name", key("job_name").alias("node"))
    return (keyed.join(direct, "node", "left").join(reach, "node", "left")
            .select("job_name",
                    F.coalesce(F.col("direct_count"), F.lit(0)).alias("direct_count"),
                    F.coalesce(F.col("downstream_count"), F.lit(0)).alias("downstream_count")))


def upstream_blockers(pending: DataFrame, edges: DataFrame, completed_keys: DataFrame) -> DataFrame:
    """Per pending job, every upstream name not completed this cycle, at its nearest
    distance. The walk passes through any name, completed or not."""
    starts = pending.select(key("job_name").alias("src"))
    done = completed_keys.select(F.col("_k").alias("dst"))
    reach = reachable_pairs(upward_arcs(edges), starts)
    return (reach.where(F.col("src") != F.col("dst"))
            .join(done, "dst", "left_anti")
            .select(F.col("src").alias("job_name"), F.col("dst").alias("blocker_name"),
                    F.col("distance").cast("int").alias("distance")))


def spread_lowest(arcs: DataFrame, values: DataFrame) -> DataFrame:
    """``node`` and the lowest ``low`` of itself and all nodes that lead to it.

    ``arcs`` has ``src`` and ``dst``; ``values`` has each node once, with its
    own value ``low`` of any type that can be ordered. Only nodes whose value
    fell in one step pass it on in the next.
    """
    state = materialize(values.select("node", "low", F.lit(True).alias("fell")))
    while True:
        offers = (arcs.join(shuffled(state.where("fell").select(F.col("node").alias("src"), "low")), "src")
                  .groupBy(F.col("dst").alias("node")).agg(F.min("low").alias("offer")))
        fell = F.coalesce(F.col("offer") < F.col("low"), F.lit(False))
        state, changed = materialize_counted(
            state.join(shuffled(offers), "node", "left")
            .select("node", F.when(fell, F.col("offer")).otherwise(F.col("low")).alias("low"), fell.alias("fell")),
            F.count_if("fell"))
        if not changed:
            return state.select("node", "low")


# ---- cycles -----------------------------------------------------------------

def cycle_core(arcs: DataFrame) -> DataFrame:
    """Arcs left after repeatedly removing nodes without an incoming or an
    outgoing arc. Every cycle survives; acyclic chains peel away."""
    current, size, current_bytes = materialize_measured(arcs)
    sides = JoinSides(arcs.sparkSession)
    while True:
        # The nodes are no larger than the arcs left (each has one).
        side = sides.of(2 * current_bytes)
        has_in = current.select(F.col("dst").alias("node")).distinct()
        has_out = current.select(F.col("src").alias("node")).distinct()
        alive = has_in.join(side(has_out), "node", "left_semi")
        trimmed = (current.join(side(alive.withColumnRenamed("node", "src")), "src", "left_semi")
                   .join(side(alive.withColumnRenamed("node", "dst")), "dst", "left_semi")
                   .select("src", "dst"))
        trimmed, new_size, new_bytes = materialize_measured(trimmed)
        if new_size == size:
            return trimmed
        current, size, current_bytes = trimmed, new_size, new_bytes


def dependency_cycles(edges: DataFrame) -> DataFrame:
    """Names on a dependency cycle, with their strongly connected component.

    ``cycle_id`` is the component's smallest name and ``cycle_size`` its size.
    Every node of the cycle core gets the smallest name that leads to it. Nodes
    that lead back to that name over nodes with the same one are its
    component. What is left is trimmed and treated alike, so a long cycle
    costs as many rows as it has edges, not as it has pairs of nodes.
    """
    arcs = cycle_core(downward_arcs(edges))
    loops = arcs.where("src = dst").select(F.col("src").alias("job_name"), F.lit(True).alias("loop"))
    found = arcs.where("false").select(F.col("src").alias("job_name"), F.col("dst").alias("cycle_id"))
    while not arcs.isEmpty():
        names = spread_lowest(arcs, arcs.select(F.col("src").alias("node"), F.col("src").alias("low")).distinct())
        of_src = names.select(F.col("node").alias("src"), F.col("low").alias("name"))
        of_dst = names.select(F.col("node").alias("dst"), F.col("low").alias("name"))
        back = materialize(arcs.join(of_src, "src").join(of_dst, ["dst", "name"])
                           .select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        apart = spread_lowest(back, names.select("node", (F.col("node") != F.col("low")).alias("low")))
        members = materialize(apart.where("NOT low").select("node").join(names, "node"))
        found = found.unionByName(members.select(F.col("node").alias("job_name"), F.col("low").alias("cycle_id")))
        arcs = cycle_core(arcs.join(members.select(F.col("node").alias("src")), "src", "left_anti")
                          .join(members.select(F.col("node").alias("dst")), "dst", "left_anti").select("src", "dst"))
    sizes = found.groupBy("cycle_id").agg(F.count(F.lit(1)).alias("cycle_size"))
    return (found.join(sizes, "cycle_id").join(loops, "job_name", "left")
            .where("cycle_size > 1 OR loop").select("job_name", "cycle_id", "cycle_size"))


# ---- the dependency tree -----------------------------------------------------

def _definition_arcs(defs_keyed: DataFrame, edges: DataFrame) -> DataFrame:
    """Arcs ``prev -> next`` whose both ends are definitions, with next's spelling."""
    names = defs_keyed.select(F.col("_k").alias("next"), F.col("job_name").alias("next_name"))
    prevs = defs_keyed.select(F.col("_k").alias("prev"))
    arcs = downward_arcs(edges).select(F.col("src").alias("prev"), F.col("dst").alias("next"))
    return arcs.join(prevs, "prev", "left_semi").join(names, "next")


def tree_roots(defs_keyed: DataFrame, edges: DataFrame) -> DataFrame:
    """Definitions (deleted ones included) that are the dependent of no edge."""
    dependents = edges.select(key("job_name").alias("_k"))
    return defs_keyed.join(dependents, "_k", "left_anti")


def dependency_tree(defs: DataFrame, edges: DataFrame, max_depth: int = 100) -> DataFrame:
    """One row per dependency path from a root, the one-element root paths included.

    A path never repeats a definition (exact membership of the lower-cased
    name), so a cycle ends it. Paths longer than ``max_depth`` levels raise
    ``DepthLimitExceeded`` instead of being cut.
    """
    d = defs.withColumn("_k", key("job_name"))
    arcs, _, arc_bytes = materialize_measured(_definition_arcs(d, edges))
    if arc_bytes <= broadcast_limit(defs.sparkSession):
        arcs = F.broadcast(arcs)
    frontier = materialize(tree_roots(d, edges).select(
        F.array("_k").alias("keys"), F.array("job_name").alias("names"),
        F.col("_k").alias("last"), F.lit(0).alias("level")))
    levels = [frontier]
    level = 0
    while True:
        grown = (frontier.join(arcs, frontier["last"] == arcs["prev"])
                 .where(~F.array_contains("keys", F.col("next")))
                 .select(F.concat("keys", F.array("next")).alias("keys"),
                         F.concat("names", F.array("next_name")).alias("names"),
                         F.col("next").alias("last"), F.lit(level + 1).alias("level")))
        grown, found = materialize_counted(grown)
        if found == 0:
            break
        level += 1
        if level > max_depth:
            raise DepthLimitExceeded(
                f"a dependency path is deeper than the maximum of {max_depth} levels")
        frontier = grown
        levels.append(frontier)
    paths = _union_all(levels)
    info = d.select(F.col("_k").alias("last"), "job_name", "object_type", "workspace_name",
                    "priority", "object_name")
    return paths.join(info, "last").select(
        F.col("level").cast("int").alias("level"), "job_name",
        F.concat(F.repeat(F.lit(TREE_INDENT), F.col("level")), F.col("object_name"))
        .alias("indented_name"),
        "object_type", "workspace_name", "priority",
        F.array_join("names", PATH_SEPARATOR).alias("full_path"))


def tree_members(defs: DataFrame, edges: DataFrame) -> DataFrame:
    """Keys of definitions some root reaches (the job names present in the tree).

    A definition reachable from a root by any walk is also reachable by a
    path without repeats, so node reachability decides membership without
    enumerating paths. The walk tracks reached nodes only (one constant
    source), not (root, node) pairs.
    """
    d = defs.withColumn("_k", key("job_name"))
    arcs = _definition_arcs(d, edges).select(F.col("prev").alias("src"),
                                             F.col("next").alias("dst"))
    roots = tree_roots(d, edges).select(F.lit(True).alias("src"), F.col("_k").alias("dst"))
    return walk(roots, arcs, start_distance=0).select(F.col("dst").alias("_k"))


def unreachable_jobs(defs: DataFrame, edges: DataFrame, cycles: DataFrame) -> DataFrame:
    """Definitions no root reaches, whether they sit on a cycle, and whether one
    of their edges names a precedent without a definition."""
    d = defs.withColumn("_k", key("job_name"))
    missing = d.join(tree_members(defs, edges), "_k", "left_anti")
    on_cycle = cycles.select(F.col("job_name").alias("_k")).withColumn("_cyc", F.lit(True))
    known = d.select(F.col("_k").alias("_pk"))
    unknown_prec = (edges.select(key("job_name").alias("_k"),
                                 key("precedent_job_name").alias("_pk"))
                    .join(known, "_pk", "left_anti").select("_k").distinct()
                    .withColumn("_unk", F.lit(True)))
    return (missing.join(on_cycle, "_k", "left").join(unknown_prec, "_k", "left")
            .select("job_name",
                    F.coalesce(F.col("_cyc"), F.lit(False)).alias("in_cycle"),
                    F.coalesce(F.col("_unk"), F.lit(False)).alias("has_unknown_precedent")))
