"""DuckDB reference queries for changed files and diff hunks."""

from __future__ import annotations

_CHANGED_FILES_FROM_CLAUSE = """
FROM (SELECT DISTINCT * FROM file_snapshots WHERE side = 'base') base
FULL JOIN (SELECT DISTINCT * FROM file_snapshots WHERE side = 'head') head
    USING (change_id, file_path)
WHERE (base.file_mode IS DISTINCT FROM head.file_mode
       OR base.content IS DISTINCT FROM head.content)"""

CHANGED_FILES = f"""SELECT change_id, file_path,
       CASE WHEN base.side IS NULL THEN 'added' WHEN head.side IS NULL THEN 'removed'
            ELSE 'altered' END AS change_kind,
       base.file_mode AS base_mode, head.file_mode AS head_mode {_CHANGED_FILES_FROM_CLAUSE}"""

CHANGED_MODEL_FILES = f"""SELECT change_id, file_path,
       base.content AS base_sql, head.content AS head_sql {_CHANGED_FILES_FROM_CLAUSE}
  AND starts_with(file_path, 'models/') AND ends_with(file_path, '.sql')"""

_WHITESPACE_PATTERN = r"[\s\v\x1c-\x1f\x85\pZ]+"
_HUNK_HEADER_PATTERN = rf"^@@{_WHITESPACE_PATTERN}-(\d{{1,18}})(?:,(\d{{1,18}}))?{_WHITESPACE_PATTERN}\+(\d{{1,18}})(?:,(\d{{1,18}}))?{_WHITESPACE_PATTERN}@@"

DIFF_HUNKS = f"""WITH diff AS (
    SELECT DISTINCT change_id, file_path, string_split(diff_text, chr(10)) AS lines
    FROM file_diffs),
numbered AS (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM diff),
header AS (
    SELECT change_id, file_path,
           row_number() OVER (PARTITION BY change_id, file_path ORDER BY place)::INT AS hunk,
           regexp_extract(line, '{_HUNK_HEADER_PATTERN}', ['b', 'l', 'h', 'm']) AS found
    FROM numbered WHERE regexp_matches(line, '{_HUNK_HEADER_PATTERN}')),
sided AS (
    SELECT *, 'base' AS side, found.b AS start, found.l AS size FROM header
    UNION ALL
    SELECT *, 'head', found.h, found.m FROM header)
SELECT change_id, file_path, hunk, side, start::BIGINT AS first_line,
       first_line + if(size = '', '1', size)::BIGINT - 1 AS last_line
FROM sided WHERE size NOT SIMILAR TO '0+'"""
