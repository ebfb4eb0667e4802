"""Detect each review run's changed files, columns and line ranges, and build its impact requests.

Snapshots, diffs and manifest nodes are each reduced to one row per ``FILE_KEY`` and joined on that
partitioning. The SQL is parsed only after these joins, because Spark loses partitioning information
at a Python step. Each input is thus shuffled once, and a run with many files spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.select_list import select_list
from martflow.functions.text import WHITE_SPACE

FILE_KEY = ["change_id", "file_path"]
SIDES = ("base", "head")
COLUMN_CHANGES = ("added", "removed", "modified")

# The location of model files, and the four change types.
MODEL_FOLDER = "models/"
MODEL_SUFFIX = ".sql"
COLUMNS_ONLY = "columns_only"
OTHER_SQL_ONLY = "other_sql_only"
BOTH = "both (columns + other SQL)"
UNDETERMINED = "undetermined"

_INLINE_WHITESPACE = rf"[{WHITE_SPACE}&&[^\n]]++"
_RANGE = r"[0-9]{1,18}(?:,[0-9]{1,18})?"
_HUNK_HEADER = rf"(?md)^@@{_INLINE_WHITESPACE}-({_RANGE}){_INLINE_WHITESPACE}\+({_RANGE}){_INLINE_WHITESPACE}@@"


def is_model_file(folder: str = MODEL_FOLDER, suffix: str = MODEL_SUFFIX) -> Column:
    """Check whether ``file_path`` is a model file (case-sensitive)."""
    return F.col("file_path").startswith(folder) & F.col("file_path").endswith(suffix)


def _diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return both sides' mode and content per changed file. Duplicates are combined map-side."""
    pivot_exprs = (
        F.expr(f"max(IF(side = '{side}', {source_col}, NULL)) AS {side}_{name}")
        for name, source_col in (("mode", "file_mode"), ("content", "content"))
        for side in SIDES
    )
    return (
        snapshots.filter(F.col("side").isin(*SIDES))
        .groupBy(*FILE_KEY)
        .agg(*pivot_exprs)
        .filter("NOT (base_mode <=> head_mode AND base_content <=> head_content)")
    )


def changed_files(snapshots: DataFrame) -> DataFrame:
    """Find each run's added, removed or altered files. Shuffles SHA-256 digests, not content."""
    digests = snapshots.withColumn("content", F.sha2("content", 256))
    return _diff_snapshots(digests).selectExpr(
        *FILE_KEY,
        "IF(base_mode IS NULL, 'added', IF(head_mode IS NULL, 'removed', 'altered')) change_kind",
        "base_mode",
        "head_mode",
    )


def changed_model_files(
    snapshots: DataFrame, folder: str = MODEL_FOLDER, suffix: str = MODEL_SUFFIX
) -> DataFrame:
    """Return base and head SQL per changed model file; other paths are filtered at the scan."""
    return _diff_snapshots(snapshots.filter(is_model_file(folder, suffix))).selectExpr(
        *FILE_KEY, *(f"{side}_content AS {side}_sql" for side in SIDES)
    )


def extract_select_columns(df: DataFrame, sql_col: str) -> DataFrame:
    """Return one row per output column of each ``sql_col`` query, with its select list's lines."""
    other_cols = [name for name in df.columns if name != sql_col]
    return df.select(*other_cols, select_list(sql_col).alias("list")).selectExpr(
        *other_cols,
        "explode(list.columns) AS (column_name, expression)",
        "list.start_line",
        "list.end_line",
    )


def column_diff(files: DataFrame) -> DataFrame:
    """Compare the base and head select lists from ``changed_model_files``.

    Replaces the SQL text with ``base_list`` and ``head_list``; ``changes``, a map from each changed
    column to its kind of change; and the sorted ``added``, ``removed`` and ``modified`` names.
    """
    changes_sql = """
        map_filter(
            map_zip_with(
                coalesce(base_list.columns, map()),
                coalesce(head_list.columns, map()),
                (name, old, new) -> CASE WHEN old IS NULL THEN 'added'
                                         WHEN new IS NULL THEN 'removed'
                                         WHEN old != new THEN 'modified' END),
            (name, how) -> how IS NOT NULL)"""
    names_by_kind = {
        kind: F.expr(
            f"sort_array(map_keys(map_filter(changes, (name, how) -> how = '{kind}')))"
        )
        for kind in COLUMN_CHANGES
    }
    return (
        files.withColumns(
            {f"{side}_list": select_list(f"{side}_sql") for side in SIDES}
        )
        .drop(*(f"{side}_sql" for side in SIDES))
        .withColumn("changes", F.expr(changes_sql))
        .withColumns(names_by_kind)
    )


def _parse_changed_ranges(diffs: DataFrame) -> DataFrame:
    """Parse hunk headers into line ranges per file and side; empty ranges end before they start."""
    # Extract the header ranges first to avoid shuffling the diff text.
    headers = diffs.select(
        *FILE_KEY,
        *(
            F.regexp_extract_all("diff_text", F.lit(_HUNK_HEADER), group).alias(side)
            for group, side in enumerate(SIDES, start=1)
        ),
    )
    start = "bigint(split_part(text, ',', 1))"
    length = "coalesce(try_cast(split_part(text, ',', 2) AS BIGINT), 1)"
    range_sql = f"struct({start} AS first_line, {start} + {length} - 1 AS last_line)"
    return headers.dropDuplicates(FILE_KEY).selectExpr(
        *FILE_KEY,
        *(f"transform({side}, text -> {range_sql}) AS {side}_ranges" for side in SIDES),
    )


def parse_diff_hunks(diffs: DataFrame) -> DataFrame:
    """Return one row per hunk and side with changed lines, skipping malformed headers."""
    return (
        _parse_changed_ranges(diffs)
        .selectExpr(
            *FILE_KEY,
            "stack(2, 'base', base_ranges, 'head', head_ranges) (side, ranges)",
        )
        .selectExpr(*FILE_KEY, "side", "posexplode(ranges) AS (place, lines)")
        .selectExpr(*FILE_KEY, "place + 1 AS hunk", "side", "lines.*")
        .filter("first_line <= last_line")
    )


def _with_regions(files: DataFrame, diffs: DataFrame) -> DataFrame:
    """Extend ``column_diff`` with per-side flags for edits inside and outside the select list."""
    flags = {}
    for side in SIDES:
        start = f"{side}_list.start_line"
        end = f"{side}_list.end_line"
        predicates = {
            "inside": f"r.first_line <= {end} AND r.last_line >= {start}",
            "outside": f"(r.first_line >= {start} AND r.last_line <= {end}) IS NOT TRUE",
        }
        for region, predicate in predicates.items():
            flags[f"{side}_{region}"] = F.expr(
                f"exists({side}_ranges, r -> r.first_line <= r.last_line AND {predicate}) IS TRUE"
            )
    return column_diff(
        files.join(_parse_changed_ranges(diffs), FILE_KEY, "left")
    ).withColumns(flags)


def change_regions(files: DataFrame, diffs: DataFrame) -> DataFrame:
    """Flag edits inside and outside the select list, one row per changed model file and side."""
    stack_args = ", ".join(
        f"'{side}', {side}_list.start_line, {side}_list.end_line, {side}_inside, {side}_outside"
        for side in SIDES
    )
    return _with_regions(files, diffs).selectExpr(
        *FILE_KEY,
        f"stack(2, {stack_args}) (side, start_line, end_line, inside_select, outside_select)",
    )


def classify_changes(files: DataFrame, diffs: DataFrame) -> DataFrame:
    """Replace the SQL text of changed model files with their column changes and ``change_type``."""
    in_columns = F.expr("size(changes) > 0 OR base_inside OR head_inside")
    in_other_sql = F.expr("base_outside OR head_outside")
    change_type = F.when(
        in_columns, F.when(in_other_sql, BOTH).otherwise(COLUMNS_ONLY)
    ).otherwise(F.when(in_other_sql, OTHER_SQL_ONLY).otherwise(UNDETERMINED))
    other_cols = files.drop(*(f"{side}_sql" for side in SIDES)).columns
    return _with_regions(files, diffs).select(
        *other_cols, "changes", *COLUMN_CHANGES, change_type.alias("change_type")
    )


def resolve_models(files: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add each file's ``unique_id`` and ``model_name``, and whether it is ``in_manifest``.

    Uses the first model matching the file's path. If none matches, both derive from the file name.
    """
    first_models = (
        nodes.filter("resource_type = 'model'")
        .groupBy("change_id", F.col("original_file_path").alias("file_path"))
        .agg(F.expr("min_by(struct(unique_id, name), ordinal) AS node"))
    )
    stem = r"regexp_replace(substring_index(file_path, '/', -1), r'\.[^.]*\z', '')"
    return files.join(first_models, FILE_KEY, "left").selectExpr(
        *files.columns,
        f"coalesce(node.unique_id, 'model.unknown.' || {stem}) AS unique_id",
        f"IF(node.name != '', node.name, {stem}) AS model_name",
        "node IS NOT NULL AS in_manifest",
    )


def analyse_changes(
    snapshots: DataFrame, diffs: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return each changed model file with its column changes, change type and manifest node."""
    files = resolve_models(changed_model_files(snapshots), nodes)
    return classify_changes(files, diffs.filter(is_model_file()))


def build_impact_requests(analyses: DataFrame) -> DataFrame:
    """Build the deduplicated lineage trace requests for each run.

    Changed columns are traced by name. The whole model is traced as well, unless only those
    columns changed.
    """
    requests_sql = f"""
        stack(2, 'columns', array_join(sort_array(map_keys(changes)), ','), size(changes) > 0,
                 'model', '', size(changes) = 0 OR change_type != '{COLUMNS_ONLY}')
        AS (mode, request_columns, wanted)"""
    request_key = F.concat_ws("|", "unique_id", "mode", "request_columns").alias(
        "request_key"
    )
    return (
        analyses.selectExpr(*FILE_KEY, "model_name", "unique_id", requests_sql)
        .filter("wanted")
        .groupBy("change_id", request_key)
        .agg(
            F.expr(
                "min(struct(file_path, model_name, unique_id, mode, request_columns)) first"
            )
        )
        .select("change_id", "request_key", "first.*")
    )
