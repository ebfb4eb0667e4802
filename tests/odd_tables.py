"""Generators for small source tables of edge-case rows.

All data is synthetic, including the deliberately malformed CSV, JSON, SQL and diffs. Values are
sampled from short lists with a fixed seed to produce duplicate and colliding keys.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from martflow.sources.schemas import RAW_TABLES

MAX_LONG = 2**63 - 1
PROJECTS = ["a", "b", "c", " a", "É"]
NAMES = ["x", "y", "z", "w.v2"]
NODES = [f"model.{project}.{name}" for project in PROJECTS for name in NAMES] + [
    "dotless",
    "model..x",
    "model.unknown.x",
    "source.a.raw.t",
    "model.a.\U0001f33f",
    "model.a.～",
]
COLUMNS = ["id", "total", "Total", "note", "f(a", " b)", ""]
PATHS = [
    f"models/{folder}{name}.sql" for folder in ("", "old/", "é f/") for name in NAMES
] + [
    "models/.sql",
    "Models/x.sql",
    "models/x.SQL",
    "macros/m.sql",
    "docs/a.md",
]
REPORT_MARKER = "<!-- model-change-report -->"


def _generate_timestamp(rng: Random) -> datetime:
    return datetime(2025, 3, 1) + timedelta(
        hours=84 * rng.randrange(9), seconds=rng.randrange(2)
    )


def _with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def generate_shop_tables(rng: Random) -> dict[str, list]:
    dates = [
        None,
        date(2025, 9, 30),
        date(2025, 10, 1),
        date(2025, 11, 1),
        date(2025, 12, 1),
    ]
    dates += [date(2025, 6, 20) + timedelta(rng.randrange(200)) for _ in range(40)]
    names = [None, "", " pad ", "Ünal", "\U0001f33f", "～"]
    statuses = [None, "", "completed", "completed", "returned", "Returned", "placed "]
    methods = [
        None,
        "coupon",
        "Coupon",
        "credit_card",
        "bank_transfer",
        "gift_card",
        "cash",
    ]
    amounts = [None, 0, 1, 10, 333, 1999, 2000, -1500, -4000]
    customers = [
        (rng.choice([None, *range(25)]), *rng.choices(names, k=2)) for _ in range(30)
    ]
    orders = [
        (
            rng.choice([None] * 9 + [*range(120)]),
            rng.choice([None, *range(3, 30)]),
            rng.choice(dates),
            rng.choice(statuses),
        )
        for _ in range(130)
    ]
    payments = [
        (
            rng.choice([None] * 9 + [*range(600)]),
            rng.choice([None] * 9 + [*range(20, 140)]),
            rng.choice(methods),
            rng.choice([None, "success", "success", "fail", "Success"]),
            rng.choice(amounts),
            rng.choice(dates),
        )
        for _ in range(240)
    ]
    customers.append((MAX_LONG, "Very", "Rich"))
    orders.append((MAX_LONG, MAX_LONG, date(2025, 6, 1), "huge"))
    payments += [
        (-n, MAX_LONG, "coupon", "success", MAX_LONG, date(2025, 11, n)) for n in (1, 2)
    ]
    tables = zip(RAW_TABLES, (customers, orders, payments))
    return {name: _with_duplicates(rng, rows) for name, rows in tables}


def csv_files(rng: Random) -> list:
    valid_values = {
        "bigint": ["1", "2", "-3", "007", '"4"', "", '""', "-0", str(MAX_LONG)],
        "date": [
            "2024-02-29",
            "2025-01-31",
            '"2025-01-01"',
            "",
            "0001-01-01",
            "1582-10-10",
        ],
        "string": [
            "a",
            " b ",
            '"c,d"',
            '"e ""f"""',
            "",
            '""',
            '""""',
            "g\rh",
            "\\",
            "#",
            "é\x85",
        ],
    }
    invalid_values = [
        "+1",
        " 1",
        "1.5",
        "1.",
        "1e3",
        "٣",
        str(2**63),
        "2025-02-29",
        "2025-1-1",
        "0000-01-01",
    ]
    invalid_values += ['"open', 'in"side', '"a"b', '"""', "a,b", "1 ", "2025-01-01 "]
    files = [("raw_orders", None), ("raw_orders", ""), ("raw_orders", "\n1,1,,a")]
    files += [("other", 'a,,"B ""b"""\n1.5,2,\n3,2025-01-01,'), ("other", '"a\n1')]
    files += [("x", "a\n\n1\n")]
    for _ in range(45):
        table = rng.choice(list(RAW_TABLES))
        header = ",".join(RAW_TABLES[table])
        lines = [
            rng.choice(
                [header] * 6 + [header.upper(), f"﻿{header}", f"{header} ", "id"]
            )
        ]
        for _ in range(rng.randrange(9)):
            dtypes = RAW_TABLES[table].values()
            record = ",".join(
                rng.choice(invalid_values if rng.random() < 0.1 else valid_values[t])
                for t in dtypes
            )
            lines.append(rng.choice([record] * 12 + ["", " ", header, f"{record},"]))
        line_ending = rng.choice(["\n", "\r\n"])
        files.append(
            (table, line_ending.join(lines) + rng.choice(["", line_ending, "\r"]))
        )
    return [
        (file_id, table, _generate_timestamp(rng), content)
        for file_id, (table, content) in enumerate(files)
    ]


def _format_json_object(members) -> str:
    """Format (key, JSON text) pairs as a JSON object, allowing duplicate keys."""
    return (
        "{"
        + ", ".join(f"{json.dumps(key)}: {value_json}" for key, value_json in members)
        + "}"
    )


def _generate_artifact_json(rng: Random, nodes: list) -> str | None:
    text = _format_json_object(
        [("nodes", '{"first": {}}'), ("nodes", _format_json_object(nodes))]
    )
    invalid_payloads = [
        None,
        "",
        "[]",
        "{}",
        "null",
        '{"nodes": []}',
        '{"nodes": "{}"}',
        '{"nodes": {}}',
    ]
    invalid_payloads += [
        text[:-1],
        f"{text} x",
        text.replace('"', "'"),
        '{"nodes": {}, "n": NaN}',
    ]
    return (
        rng.choice(invalid_payloads)
        if rng.random() < 0.2
        else rng.choice([text, f" {text}\n"])
    )


def _generate_manifest(rng: Random) -> str | None:
    def generate_model_node() -> dict:
        return {
            "resource_type": rng.choice(["model"] * 6 + ["Model", "analysis", 1]),
            "name": rng.choice([*NAMES, "", None, 7]),
            "original_file_path": rng.choice([*PATHS, None]),
            "access": rng.choice(
                ["public", "Public", "protected", "private", None, ["public"]]
            ),
        }

    def generate_test_node() -> dict:
        test_types = [{"name": "unique"}, {"name": "not_null"}]
        return {
            "resource_type": "test",
            "attached_node": rng.choice([*NODES[:4], None]),
            "column_name": rng.choice(["id", "id", "note", None, 3]),
            "test_metadata": rng.choice(test_types * 3 + ["unique"]),
        }

    nodes = [
        (rng.choice(NODES), rng.choice([generate_model_node()] * 9 + [None, 5]))
        for _ in range(9)
    ]
    nodes += [(f"test.a.t{rng.randrange(60)}", generate_test_node()) for _ in range(8)]
    return _generate_artifact_json(
        rng, [(key, json.dumps(node)) for key, node in nodes]
    )


def _generate_catalog(rng: Random) -> str | None:
    def generate_column() -> str:
        dtype = rng.choice(['"INT"', '"INT"', '"int"', "null", "4"])
        index = rng.choice(
            ["1", "-2", "2.0", '"3"', "true", "1e1", str(2**63), str(MAX_LONG)]
        )
        return rng.choice(
            [_format_json_object([("type", dtype), ("index", index)])] * 7
            + ["null", '"INT"']
        )

    def generate_node() -> str:
        columns = _format_json_object(
            (rng.choice(COLUMNS), generate_column()) for _ in range(rng.randrange(6))
        )
        return rng.choice(
            [_format_json_object([("columns", columns)])] * 7
            + ["{}", '{"columns": []}', "1"]
        )

    return _generate_artifact_json(
        rng, [(rng.choice(NODES), generate_node()) for _ in range(14)]
    )


def generate_sql_text(rng: Random) -> str | None:
    expressions = [
        "id",
        "ID",
        "t.total",
        "total + 1 as total",
        "note",
        "'a,B' AS note",
        "f(a, b)",
        "*",
    ]
    expressions += [
        "x  as\tgröße",
        "(select 1 from u) n",
        "'it\\'s' q",
        '"Q"',
        "fee$1",
        "1",
        " ",
        "9é_z",
    ]
    expressions += [
        rng.choice(
            ["valid_from", "selected", "a)", "'open", "-- from here\n b", "İ as i"]
        )
    ]
    whitespace = rng.choice([" ", "\n", "\r\n  "])
    select_list = f",{whitespace}".join(rng.choices(expressions, k=rng.randrange(5)))
    prefix = rng.choice(
        ["", "\n", "with c as (\nselect k from t\n)\n", "select o from t union\n"]
    )
    suffix = rng.choice(["", "\nwhere a, b from c\n", "\n\n"])
    text = f"{prefix}{rng.choice(['select', 'SELECT'])}{whitespace}{select_list}{whitespace}From t{suffix}"
    return rng.choice([text] * 12 + [None, "", "select 1", f"{text} select"])


def _generate_diff_text(rng: Random) -> str | None:
    def generate_hunk_header() -> str:
        base, head = (
            f"{rng.randrange(7)}{rng.choice(['', '', ',0', ',3'])}" for _ in "bh"
        )
        valid = [f"@@ -{base} +{head} @@", f"@@\t-{base}  +{head}\r@@ select"]
        edge_cases = [
            f" {valid[0]}",
            f"x\r{valid[0]}",
            f"@@ -{base}\n+{head} @@",
            "@@ -1, +2 @@",
            "+a",
        ]
        edge_cases += [
            f"@@ -{'9' * 18},{'9' * 18} +0,00 @@",
            f"@@ -{'1' * 19} +1 @@",
            "@@ -٣ +1 @@",
        ]
        return rng.choice(valid * 8 + edge_cases)

    return rng.choice(
        ["\n".join(generate_hunk_header() for _ in range(rng.randrange(3)))] * 9
        + [None]
    )


def _generate_tool_output(rng: Random) -> str | None:
    def generate_name():
        return rng.choice(
            [*NODES, *COLUMNS, " model.a.x ", " ", 0, 7, None, False, [], ["x"]]
        )

    def generate_affected_item():
        columns = rng.choice([[generate_name() for _ in range(3)]] * 4 + ["id", None])
        depth = rng.choice([1, 1, 2, 10, 0, -1, "2", 2.0, True, None, 2**63])
        return rng.choice(
            [{"model": generate_name(), "columns": columns, "depth": depth}] * 9
            + [generate_name()]
        )

    def generate_record(nesting: int):
        keys = [
            "unique_id",
            "model",
            "model_name",
            "node",
            "name",
            "column",
            "column_name",
        ]
        record = {
            key: generate_name()
            for key in rng.sample([*keys, "target_column", "source_column"], 3)
        }
        return (
            record | {"below": [[generate_record(nesting - 1)], generate_name()]}
            if nesting
            else record
        )

    list_keys = [
        "impacted_models",
        "downstream_models",
        "models",
        "downstream_nodes",
        "columns",
    ]
    members = [
        ("affected_items", [generate_affected_item() for _ in range(rng.randrange(8))])
        for _ in range(3)
    ]
    list_keys += ["impacted_columns", "downstream_columns"]
    members += [
        (key, [generate_name(), generate_record(0)]) for key in rng.sample(list_keys, 2)
    ]
    members += [
        ("tree", [generate_record(2)]),
        ("models", NODES),
        ("affected_items", {"model": "m"}),
    ]
    text = _format_json_object(
        (key, json.dumps(value)) for key, value in rng.sample(members, rng.randrange(4))
    )
    array_json = json.dumps([generate_record(1), generate_record(0)])
    wrapped_payloads = [
        f" {text}\n",
        f"[1] log {text} done",
        f"{{a}} {text}",
        array_json,
        f"log {array_json}",
    ]
    invalid_payloads = [None, " ", "42", '"see [2]"', text[:-1], "} {", "[NaN]"]
    return rng.choice([text] * 9 + wrapped_payloads + invalid_payloads)


def generate_review_tables(rng: Random) -> dict[str, list]:
    runs, snapshots, diffs, outputs = [], [], [], []
    for change_id in range(70):
        project = rng.choice(["a"] * 12 + ["b"] * 4 + ["", " ", None])
        revisions = rng.choices(["sha"] * 30 + ["", None], k=2)
        if change_id < 68:
            pull_request = rng.choice([None, *range(20)])
            runs.append(
                (
                    change_id,
                    project,
                    pull_request,
                    *revisions,
                    _generate_timestamp(rng),
                    _generate_manifest(rng),
                )
            )
        for path in rng.sample(PATHS, rng.randrange(9)):
            text = generate_sql_text(rng)
            for side in rng.choice(
                [["base", "head"]] * 4 + [["base"], ["head"], ["Head"]]
            ):
                mode = rng.choice(["100644"] * 3 + ["100755"])
                snapshots.append(
                    (
                        change_id,
                        side,
                        path,
                        mode,
                        rng.choice([text, generate_sql_text(rng)]),
                    )
                )
            if rng.random() < 0.9:
                diffs.append((change_id, path, _generate_diff_text(rng)))
        for _ in range(rng.randrange(6)):
            model = rng.choice(
                [rng.choice(NODES), f"model.unknown.{rng.choice(NAMES)}"]
            )
            columns = rng.choice(
                [None, ",".join(rng.choices(COLUMNS, k=rng.randrange(4)))]
            )
            exit_code = rng.choice([0] * 8 + [1, None])
            error = rng.choice([None, "", " a | <b>\nc "])
            tool_call = (model, columns, exit_code, _generate_tool_output(rng), error)
            outputs.append(
                (
                    len(outputs),
                    change_id,
                    *tool_call,
                    rng.choice([None, _generate_timestamp(rng)]),
                )
            )
    return {
        "change_runs": runs,
        "file_snapshots": _with_duplicates(rng, snapshots),
        "file_diffs": _with_duplicates(rng, diffs),
        "tool_outputs": _with_duplicates(rng, outputs),
    }


def generate_lineage_tables(rng: Random) -> dict[str, list]:
    node_ids = [None, None, *NODES]
    model_edges = [
        (rng.choice(PROJECTS), *rng.choices(node_ids, k=2)) for _ in range(36)
    ]
    model_edges += [
        ("a", "model.a.lone", None),
        ("b", None, "model.a.lone"),
        ("a", None, None),
    ]
    model_edges += [
        ("a", "model.a.loop", "model.a.loop"),
        ("a", "model.unknown.x", "model.b.y"),
    ]
    model_edges += [("a", "model.b.z", "model.c.z"), ("c", "model.c.z", "model.b.z")]
    column_nodes = [(node, column) for node in node_ids for column in [None, *COLUMNS]]
    column_edges = [
        (rng.choice(PROJECTS), *rng.choice(column_nodes), *rng.choice(column_nodes))
        for _ in range(260)
    ]
    cycle = [
        ("model.a.x", "id"),
        ("model.b.y", "id"),
        ("model.a.x", "note"),
        ("model.a.x", "id"),
    ]
    column_edges += [
        ("a", *parent, *child) for parent, child in zip(cycle, [*cycle[1:], cycle[0]])
    ]
    artifacts = [
        (
            artifact_id,
            rng.choice([*PROJECTS, ""]),
            _generate_timestamp(rng),
            _generate_manifest(rng),
            _generate_catalog(rng),
        )
        for artifact_id in range(40)
    ]
    return {
        "model_edges": _with_duplicates(rng, model_edges),
        "column_edges": _with_duplicates(rng, column_edges),
        "artifacts": [*artifacts, (40, "broken", _generate_timestamp(rng), None, "{}")],
    }


def review_comments(rng: Random) -> list:
    def part_header(part_number) -> str:
        return f"{REPORT_MARKER}\n<!-- model-change-report-part:{part_number}/3 -->"

    posted = [
        None,
        "thanks",
        REPORT_MARKER,
        f"> {REPORT_MARKER}",
        REPORT_MARKER.upper(),
        part_header(0),
        part_header(2),
        part_header("002"),
    ]
    posted += [
        part_header(10),
        part_header("9" * 30),
        part_header("x"),
        part_header(3) + part_header(1),
    ]
    block = "<details>\n" + "\U0001f33f row\n" * 4000 + "</details>"
    queued = [
        None,
        "",
        "no marker",
        f"{REPORT_MARKER}\nshort",
        "\U0001f33f" * 60000,
        "x" * 60001,
    ]
    queued += [f"{REPORT_MARKER} \n{block} between {block}\n{block}\n tail"]
    queued += [f"{block}{' ' * 60000}{block}"]
    queued += ["<details>" + "line\n" * 13000 + "y" * 120000 + "\n\nz</details>"]
    comments = [("posted", body) for body in posted * 4] + [
        ("queued", body) for body in queued * 2
    ]
    rng.shuffle(comments)
    return [
        (
            comment_id,
            rng.choice("ab"),
            rng.randrange(6),
            status,
            _generate_timestamp(rng),
            body,
        )
        for comment_id, (status, body) in enumerate(comments, start=-3)
    ]


def generate_all_tables(seed: int = 1) -> dict[str, list]:
    rng = Random(seed)
    return {
        **generate_shop_tables(rng),
        **generate_review_tables(rng),
        **generate_lineage_tables(rng),
        "csv_files": csv_files(rng),
        "review_comments": review_comments(rng),
    }
