"""Reference SQL for the dependency-graph reports, for DuckDB over the same tables."""

from runledger.plans.cycle_sql import COMPLETED_JOBS, PENDING_JOBS

ORPHAN_EDGES = """
SELECT e.job_name, count(*) AS edge_count
FROM refresh_job_precedence e
WHERE lower(e.job_name) NOT IN (SELECT lower(job_name) FROM refresh_jobs)
GROUP BY e.job_name
"""

INTEGRITY_REPORT = f"""
WITH n AS (SELECT count(*) AS unmapped FROM ({ORPHAN_EDGES}))
SELECT unmapped,
       format('{{:,}}', unmapped) || ' job_name not mapped in refresh_job_precedence' AS title,
       format('{{:,}}', unmapped) || ' values missing in refresh_jobs' AS subtitle,
       unmapped AS total_unmapped,
       CASE WHEN unmapped = 0 THEN ''
            ELSE format('{{:,}}', unmapped) || ' job_name not mapped in refresh_job_precedence'
                 || chr(10) END AS problems
FROM n
"""

PRECEDENT_COUNTS = """
SELECT d.job_name, c.n AS precedent_count, COALESCE(c.n, 0) AS precedent_count_all
FROM refresh_jobs d
LEFT JOIN (SELECT lower(job_name) AS k, count(*) AS n FROM refresh_job_precedence GROUP BY 1) c
  ON c.k = lower(d.job_name)
"""

PRECEDENT_NAME_LISTS = """
WITH l AS (
  SELECT lower(job_name) AS k,
         list(precedent_job_name ORDER BY lower(precedent_job_name), precedent_job_name) AS names
  FROM refresh_job_precedence GROUP BY 1
)
SELECT d.job_name,
       COALESCE(array_to_string(l.names, '|'), '') AS precedents_pipe,
       COALESCE(array_to_string(l.names, chr(10)), 'No precedents') AS precedents_display
FROM refresh_jobs d LEFT JOIN l ON l.k = lower(d.job_name)
"""

JOB_OVERVIEW = f"""
SELECT d.job_name, d.priority, d.object_type, d.object_name, d.workspace_name,
       c.precedent_count_all AS precedent_count,
       strftime(d.deleted, '%Y-%m-%d') AS deleted_text,
       CASE WHEN d.deleted IS NULL THEN 'Can be deleted' END AS can_be_deleted,
       d.last_modified_by, d.last_modified_on
FROM refresh_jobs d JOIN ({PRECEDENT_COUNTS}) c ON c.job_name = d.job_name
ORDER BY d.deleted ASC NULLS FIRST, lower(d.job_name), d.job_name
"""

_ARCS = """
SELECT DISTINCT lower(precedent_job_name) AS src, lower(job_name) AS dst FROM refresh_job_precedence
"""

_CLOSURE = f"""
WITH RECURSIVE arcs AS ({_ARCS}),
reach(src, dst) AS (
  SELECT src, dst FROM arcs
  UNION
  SELECT r.src, a.dst FROM reach r JOIN arcs a ON a.src = r.dst
)
SELECT src, dst FROM reach
"""

DOWNSTREAM_COUNTS = f"""
WITH arcs AS ({_ARCS}), closure AS ({_CLOSURE})
SELECT d.job_name,
       (SELECT count(*) FROM arcs a WHERE a.src = lower(d.job_name)) AS direct_count,
       (SELECT count(*) FROM closure c WHERE c.src = lower(d.job_name) AND c.dst <> c.src)
         AS downstream_count
FROM refresh_jobs d
"""

DEPENDENCY_CYCLES = f"""
WITH closure AS ({_CLOSURE})
SELECT a.src AS job_name, min(a.dst) AS cycle_id, count(*) AS cycle_size
FROM closure a JOIN closure b ON a.src = b.dst AND a.dst = b.src
GROUP BY a.src
"""

DEPENDENCY_TREE = """
WITH RECURSIVE defs AS (
  SELECT lower(job_name) AS k, * FROM refresh_jobs
), arcs AS (
  SELECT DISTINCT lower(e.precedent_job_name) AS prev, lower(e.job_name) AS nxt
  FROM refresh_job_precedence e
  WHERE lower(e.precedent_job_name) IN (SELECT k FROM defs)
    AND lower(e.job_name) IN (SELECT k FROM defs)
), paths(keys, names, last, level) AS (
  SELECT [k], [job_name], k, 0 FROM defs
  WHERE k NOT IN (SELECT lower(job_name) FROM refresh_job_precedence)
  UNION ALL
  SELECT list_append(p.keys, a.nxt), list_append(p.names, d.job_name), a.nxt, p.level + 1
  FROM paths p JOIN arcs a ON a.prev = p.last JOIN defs d ON d.k = a.nxt
  WHERE NOT list_contains(p.keys, a.nxt)
)
SELECT CAST(p.level AS INTEGER) AS level, d.job_name,
       repeat('  · ', p.level) || d.object_name AS indented_name,
       d.object_type, d.workspace_name, d.priority,
       array_to_string(p.names, ' > ') AS full_path
FROM paths p JOIN defs d ON d.k = p.last
"""

UNREACHABLE_JOBS = f"""
WITH tree AS ({DEPENDENCY_TREE}), cycles AS ({DEPENDENCY_CYCLES})
SELECT d.job_name,
       lower(d.job_name) IN (SELECT job_name FROM cycles) AS in_cycle,
       EXISTS (SELECT 1 FROM refresh_job_precedence e
               WHERE lower(e.job_name) = lower(d.job_name)
                 AND lower(e.precedent_job_name) NOT IN (SELECT lower(job_name) FROM refresh_jobs))
         AS has_unknown_precedent
FROM refresh_jobs d
WHERE d.job_name NOT IN (SELECT job_name FROM tree)
"""


# Breadth-first levels: a keyed recursion that never revisits a (job, name) pair,
# so each pair keeps the distance of the level that first reached it.
UPSTREAM_BLOCKERS = f"""
WITH RECURSIVE arcs AS (
  SELECT DISTINCT lower(job_name) AS s, lower(precedent_job_name) AS d
  FROM refresh_job_precedence
), walk(src, dst, distance) USING KEY (src, dst) AS (
  SELECT s, d, 1 FROM arcs WHERE s IN (SELECT lower(job_name) FROM ({PENDING_JOBS}))
  UNION
  SELECT w.src, a.d, w.distance + 1 FROM walk w JOIN arcs a ON a.s = w.dst
  WHERE NOT EXISTS (SELECT 1 FROM recurring.walk x WHERE x.src = w.src AND x.dst = a.d)
)
SELECT src AS job_name, dst AS blocker_name, CAST(distance AS INTEGER) AS distance FROM walk
WHERE dst <> src AND dst NOT IN (SELECT lower(job_name) FROM ({COMPLETED_JOBS}))
"""
