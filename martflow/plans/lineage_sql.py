"""DuckDB SQL equivalents of the lineage jobs, using recursive CTEs over node names."""

from __future__ import annotations

_MODEL_GRAPH_CTES = """
edge AS (
    SELECT DISTINCT parent_id AS parent, child_id AS child FROM model_edges
    WHERE parent_id IS NOT NULL AND child_id IS NOT NULL),
vertex AS (
    SELECT DISTINCT id FROM (SELECT unnest([parent_id, child_id]) AS id FROM model_edges)
    WHERE id IS NOT NULL)"""

_COLUMN_GRAPH_CTES = """
edge AS (
    SELECT DISTINCT [parent_id, parent_column] AS parent, [child_id, child_column] AS child
    FROM column_edges WHERE parent_id || parent_column || child_id || child_column IS NOT NULL)"""

# Breadth-first search from each origin. Tracking visited nodes ensures termination on cycles.
_REACHABILITY_CTES = """
search(origin, depth, frontier, seen) AS (
    SELECT DISTINCT parent, 0, [parent], [parent] FROM edge
    UNION ALL
    SELECT origin, depth + 1, list(DISTINCT child), seen || list(DISTINCT child)
    FROM (SELECT *, unnest(frontier) AS parent FROM search) JOIN edge USING (parent)
    WHERE NOT list_contains(seen, child) GROUP BY origin, depth, seen),
reach AS (SELECT origin, unnest(frontier) AS target, depth FROM search WHERE depth > 0)"""


def _project_sql(node_id_col: str) -> str:
    return f"split_part({node_id_col}, '.', 2)"


def _group_stats_sql(prefix: str) -> str:
    return f"""SELECT id AS unique_id, leader AS {prefix}_id, count(*) OVER same AS {prefix}_size,
       count(DISTINCT {_project_sql("id")}) OVER same AS project_count
FROM led WINDOW same AS (PARTITION BY leader)"""


MERGED_LINEAGE = f"""WITH {_MODEL_GRAPH_CTES}
SELECT 'model' AS level, parent_id, NULL AS parent_column, child_id, NULL AS child_column,
       count(DISTINCT project) AS exporters,
       {_project_sql("parent_id")} != {_project_sql("child_id")} AS cross_project
FROM model_edges WHERE parent_id || child_id IS NOT NULL GROUP BY parent_id, child_id
UNION ALL
SELECT 'column', parent_id, parent_column, child_id, child_column, count(DISTINCT project),
       {_project_sql("parent_id")} != {_project_sql("child_id")}
FROM column_edges WHERE parent_id || parent_column || child_id || child_column IS NOT NULL
GROUP BY parent_id, parent_column, child_id, child_column
UNION ALL
SELECT 'node', id, NULL, NULL, NULL, count(DISTINCT project), false
FROM (FROM vertex EXCEPT SELECT unnest([parent, child]) FROM edge)
JOIN model_edges ON id = coalesce(parent_id, child_id) GROUP BY id"""

DOWNSTREAM_MODELS = f"""WITH RECURSIVE {_MODEL_GRAPH_CTES}, {_REACHABILITY_CTES}
SELECT origin AS origin_id, target AS model_id, depth
FROM reach WHERE origin IN (SELECT unique_id FROM tool_outputs)"""

DOWNSTREAM_COLUMNS = f"""WITH RECURSIVE {_COLUMN_GRAPH_CTES}, {_REACHABILITY_CTES},
asked AS (
    SELECT unique_id, request_columns, unnest(string_split(request_columns, ',')) AS name
    FROM tool_outputs)
SELECT unique_id AS origin_id, request_columns, target[1] AS model_id, target[2] AS column_name,
       min(depth) AS depth
FROM asked JOIN reach ON origin = [unique_id, name] WHERE target[1] != unique_id GROUP BY ALL"""

COLUMN_PROVENANCE = f"""WITH RECURSIVE {_COLUMN_GRAPH_CTES}, {_REACHABILITY_CTES}
SELECT target[1] AS model_id, target[2] AS column_name, origin[1] AS root_id,
       origin[2] AS root_column, depth
FROM reach ANTI JOIN (FROM edge WHERE parent != child) ON child = origin"""

BLAST_RADIUS_RANKING = f"""WITH RECURSIVE {_MODEL_GRAPH_CTES}, {_REACHABILITY_CTES}
SELECT id AS unique_id, {_project_sql("id")} AS project, count(target) AS downstream_nodes,
       count(DISTINCT {_project_sql("target")}) FILTER ({_project_sql("target")} != {_project_sql("id")})
           AS other_projects,
       coalesce(max(depth), 0) AS max_depth,
       rank() OVER (PARTITION BY project ORDER BY downstream_nodes DESC)::INT AS impact_rank
FROM vertex LEFT JOIN reach ON origin = id GROUP BY id"""

CROSS_PROJECT_IMPACT = f"""WITH RECURSIVE {_MODEL_GRAPH_CTES}, {_REACHABILITY_CTES}
SELECT {_project_sql("origin")} AS upstream_project, {_project_sql("target")} AS downstream_project,
       count(DISTINCT origin) AS upstream_nodes, count(DISTINCT target) AS downstream_nodes,
       count(parent) AS direct_edges, min(depth) AS min_depth
FROM reach LEFT JOIN edge ON parent = origin AND child = target
WHERE upstream_project != downstream_project GROUP BY ALL"""

BUILD_WAVES = f"""WITH RECURSIVE {_MODEL_GRAPH_CTES}, {_REACHABILITY_CTES},
stuck AS (
    SELECT DISTINCT target AS id FROM reach WHERE origin IN (
        SELECT origin FROM reach JOIN edge ON parent = target AND child = origin)),
chain(id, edges) AS (
    SELECT id, 0 FROM vertex ANTI JOIN stuck USING (id)
    UNION
    SELECT child, edges + 1 FROM chain JOIN edge ON parent = id
    WHERE child != parent AND child NOT IN (FROM stuck))
SELECT id AS unique_id, max(edges) AS wave, wave IS NULL AS blocked
FROM vertex LEFT JOIN chain USING (id) GROUP BY id"""

CYCLES = f"""WITH RECURSIVE {_MODEL_GRAPH_CTES},
closure(id, other) AS (
    FROM edge UNION SELECT id, child FROM closure JOIN edge ON parent = other),
led AS (
    SELECT id, min(other) AS leader FROM (FROM closure INTERSECT SELECT other, id FROM closure)
    GROUP BY id)
{_group_stats_sql("cycle")}"""

COMPONENTS = f"""WITH RECURSIVE {_MODEL_GRAPH_CTES},
link AS (FROM edge UNION SELECT child, parent FROM edge),
flood(id, source) AS (
    SELECT id, id FROM vertex
    UNION
    SELECT child, source FROM flood JOIN link ON parent = id WHERE source < child),
led AS (SELECT id, min(source) AS leader FROM flood GROUP BY id)
{_group_stats_sql("component")}"""
