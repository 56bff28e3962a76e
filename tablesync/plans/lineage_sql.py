"""SQL equivalents of the ``lineage`` plans."""

from tablesync.plans.shared_sql import SOURCE_WITH_REPLICA_STATUS

# CTEs mapping each run to its parent and to all of its ancestors, including itself.
_ANCESTRY = """
links AS (
    SELECT pipeline_run_id AS run, parent_orchestration_pipeline_run_cd AS code,
        (SELECT min(p.pipeline_run_id) FROM run_log p
            WHERE p.orchestration_pipeline_run_cd = c.parent_orchestration_pipeline_run_cd)
            AS parent
    FROM run_log c),
ancestry AS (
    SELECT run, run AS ancestor FROM links
    UNION
    SELECT a.run, l.parent FROM ancestry a JOIN links l ON l.run = a.ancestor
    WHERE l.parent IS NOT NULL)
"""

RUN_LINEAGE_ROOTS_SQL = f"""
WITH RECURSIVE {_ANCESTRY}
SELECT a.run AS pipeline_run_id, max(top.run) AS root_run_id,
    if(root_run_id IS NULL, NULL, count(*) - 1)::INT AS depth,
    CASE WHEN root_run_id IS NULL THEN 'cycle' WHEN max(top.code) IS NULL THEN 'root'
        ELSE 'dangling' END AS ending
FROM ancestry a LEFT JOIN links top ON top.run = a.ancestor AND top.parent IS NULL
GROUP BY a.run
"""

RUN_TREE_SYNC_STATUS_SQL = f"""
WITH RECURSIVE {_ANCESTRY},
tops AS (
    SELECT run FROM links l WHERE parent IS NULL
        OR EXISTS (FROM ancestry a WHERE a.run = l.parent AND a.ancestor = l.run)),
families AS (
    SELECT run, min(ancestor) AS family FROM ancestry WHERE ancestor IN (FROM tops) GROUP BY run)
SELECT min(run) AS family_id, count(*) AS n_runs,
    count(*) FILTER (equal_copies > 0) AS replicated_runs,
    CASE replicated_runs WHEN n_runs THEN 'complete' WHEN 0 THEN 'absent' ELSE 'torn' END AS state
FROM families JOIN {SOURCE_WITH_REPLICA_STATUS} ON pipeline_run_id = run GROUP BY family
"""

JOB_DEPENDENCY_CLOSURE_SQL = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT parent_orchestration_pipeline_nm AS parent, orchestration_pipeline_nm AS child
    FROM run_log WHERE parent <> child),
paths AS (
    SELECT parent AS upstream_job, child AS downstream_job, 1 AS hops FROM edges
    UNION
    SELECT upstream_job, child, hops + 1 FROM paths JOIN edges ON parent = downstream_job
    WHERE hops < (SELECT count(DISTINCT parent) FROM edges))
SELECT upstream_job, downstream_job, min(hops) AS hops
FROM paths WHERE upstream_job <> downstream_job GROUP BY ALL
"""
