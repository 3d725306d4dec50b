"""Reference SQL for the datasource impact report, for DuckDB."""

DATASOURCE_IMPACT = """
WITH RECURSIVE arcs AS (
  SELECT DISTINCT lower(precedent_job_name) AS s, lower(job_name) AS d
  FROM refresh_job_precedence
), reads AS (
  SELECT DISTINCT datasource_type AS t, datasource_connection AS c, lower(job_name) AS j
  FROM refresh_job_sources
  WHERE job_name IS NOT NULL AND (datasource_type IS NOT NULL OR datasource_connection IS NOT NULL)
), reach(t, c, j) AS (
  SELECT t, c, j FROM reads
  UNION
  SELECT r.t, r.c, a.d FROM reach r JOIN arcs a ON a.s = r.j
)
SELECT r.t AS datasource_type, r.c AS datasource_connection,
       (SELECT count(*) FROM reads x
        WHERE x.t IS NOT DISTINCT FROM r.t AND x.c IS NOT DISTINCT FROM r.c) AS direct_jobs,
       count(*) AS impacted_jobs
FROM reach r GROUP BY r.t, r.c
"""
