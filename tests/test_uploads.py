"""Tests that compare upload parsing with line-by-line Python reference parsers. The malformed lines are synthetic."""

import json
import random
import re
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from centavo.plans.ingest import Upload
from centavo.sources.schemas import TRANSACTION_COLUMNS, USER_COLUMNS
from centavo.sources.uploads import read_lines
from tests.support import create_df, collect_sorted_rows, session_settings

CSV_LINE = (
    '1,2,2024-02-29 10:00:00,Jogos,"Monitor 24"", preto", Loja ,pix,10.5,-0.25,,7,paid'
)
JSON_LINE = '{"id_usuario": 12, "nome": "Z\\u00e9 \\"Z\\"", "telefone": 119, "data_ativacao": "2024-02-29", "x": {"a": [1]}}'

CSV_EDITS = [
    (",paid", ""),
    (",paid", ",paid,surplus"),
    (",7,paid", ""),
    ("paid", '""'),
    ("paid", '"open'),
    ("paid", 'pa"id'),
    ("paid", '"paid" '),
    ("paid", "back\\slash\n"),
    ("paid", '"' + 'long, ""text"" 😀' * 5000 + '"'),
    *(("Jogos", '"' * count) for count in range(1, 7)),
    ("Jogos", '""","""'),
    *(
        ("10.5", text)
        for text in (
            '"10,5"',
            '"10.5"',
            "10.555",
            "R$10",
            ".5",
            "5.",
            "+5",
            " 5",
            "1" * 16,
            "1" * 17,
        )
    ),
    *(
        (",7,", f",{points},")
        for points in ("7e1", "7.0", "007", "٧", "7\n", "-", 2**63 - 1, 2**63, -(2**63))
    ),
    *(
        ("2024-02-29", day)
        for day in ("2023-02-29", "29/02/2024", "2024-2-29", "0000-01-01", "0001-01-01")
    ),
    *(
        (" 10:00:00", time)
        for time in ("", "T10:00:00", " 24:00:00", " 23:59:60", " 10:00:00.5")
    ),
    ("1,2,", "transaction_id,user_id,"),
]
JSON_EDITS = [
    *(
        ("12", value)
        for value in (
            '"12"',
            "12.0",
            "1e2",
            "true",
            "null",
            "[12]",
            "012",
            str(2**63),
            str(-(2**63)),
        )
    ),
    *(
        ('"2024-02-29"', day)
        for day in ('"2023-02-29"', '""', "20240229", '"2024-02-29 "', "null", "{}")
    ),
    *(("]}}", "]}}" + suffix) for suffix in (" ", " x", "}", "]", ",1", "{}", ',"x"]')),
    ("119", "9" * 45),
    ("[1]", "NaN"),
    ("[1]", "[1,]"),
    ('"nome"', "'nome'"),
    ('"nome"', '"Nome"'),
    ("\\u00e9", "\\q"),
    ("\\u00e9", "\t"),
    ("\\u00e9", "\\ud83d\\ude00"),
    *(
        (JSON_LINE, replacement)
        for replacement in (
            "{}",
            " {} ",
            "[]",
            f"[{JSON_LINE}]",
            "null",
            "12",
            '"text"',
            " ",
        )
    ),
]


def typed(text, data_type):
    if text is None or data_type == "string":
        return text
    pattern, parse = {
        "bigint": (r"-?\d+", int),
        "decimal(18,2)": (r"-?\d{1,16}(\.\d\d?)?", Decimal),
        "date": (r"\d{4}-\d\d-\d\d", date.fromisoformat),
        "timestamp_ntz": (
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
            lambda ts: datetime(*map(int, re.split(r"\D", ts))),
        ),
    }[data_type]
    if not re.fullmatch(pattern, text, re.ASCII) or (
        data_type == "bigint" and not -(2**63) <= int(text) < 2**63
    ):
        raise ValueError(text)
    return parse(text)


def split_csv(line):
    """Return the CSV fields, or None if quoting is invalid. A comma is a delimiter after an even number of quotes."""
    fields = []
    for token in line.split(","):
        if fields and fields[-1].count('"') % 2:
            fields[-1] += "," + token
        else:
            fields.append(token)
    is_quoted = [len(field) > 1 and field[0] == field[-1] == '"' for field in fields]
    if any(
        '"' in (field[1:-1].replace('""', "") if quoted else field)
        for field, quoted in zip(fields, is_quoted)
    ):
        return None
    return [
        (field[1:-1].replace('""', '"') if quoted else field) or None
        for field, quoted in zip(fields, is_quoted)
    ]


def read_csv_line(line):
    fields = split_csv(line)
    if fields is None or len(fields) not in (11, 12):
        return *[None] * 12, "shape"
    try:
        return *map(typed, [*fields, None], TRANSACTION_COLUMNS.values()), None
    except ValueError:
        return *[None] * 12, "value"


def read_json_line(line):
    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return *[None] * 13, "syntax"
    raw_values = [
        None if record.get(name) is None else str(record[name]) for name in USER_COLUMNS
    ]
    try:
        if type(record.get("id_usuario")) not in (int, type(None)):
            raise ValueError(line)
        return (
            *map(typed, raw_values, USER_COLUMNS.values()),
            len(record.keys() - USER_COLUMNS.keys()),
            None,
        )
    except ValueError:
        return *[None] * 13, "value"


def generate_line_variants(line, edits):
    """Return rows for the original line, each edit, every truncation, and random character deletions."""
    rng = random.Random(0)
    fuzzed_lines = [
        "".join(character for character in line if rng.random() > 0.02)
        for _ in range(300)
    ]
    edited_lines = [line.replace(*edit, 1) for edit in edits]
    variants = [
        line,
        line,
        None,
        *edited_lines,
        *(line[:length] for length in range(len(line))),
        *fuzzed_lines,
    ]
    return [
        {"line_id": line_id, "file_name": "made_up", "line_text": text}
        for line_id, text in enumerate(variants)
    ]


@pytest.mark.parametrize(
    "upload_of, table, made_up, read_line",
    [
        (
            Upload.of_transactions,
            "transaction_csv_lines",
            generate_line_variants(CSV_LINE, CSV_EDITS),
            read_csv_line,
        ),
        (
            Upload.of_users,
            "user_json_lines",
            generate_line_variants(JSON_LINE, JSON_EDITS),
            read_json_line,
        ),
    ],
    ids=["csv", "json"],
)
def test_load_is_idempotent_and_parses_strictly(
    spark, warehouse, sample_dir, upload_of, table, made_up, read_line
):
    lines = made_up + pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
    upload = upload_of(warehouse)
    upload.load(create_df(spark, table, lines[::2]))
    upload.load(create_df(spark, table, lines))

    data_lines = [
        line
        for line in lines
        if line["line_text"] and not line["line_text"].startswith("transaction_id,")
    ]
    expected = sorted(
        (line["line_id"], line["file_name"], *read_line(line["line_text"]))
        for line in data_lines
    )
    assert collect_sorted_rows(upload.outcomes()) == expected
    text_by_line_id = {line["line_id"]: line["line_text"] for line in data_lines}
    rejected_rows = [
        (*row[:2], text_by_line_id[row[0]], row[-1]) for row in expected if row[-1]
    ]
    assert collect_sorted_rows(warehouse.read(upload.quarantine)) == rejected_rows


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{line_number}\r\n" for line_number in range(1, 2001))
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = collect_sorted_rows(read_lines(spark, str(tmp_path)))
    assert len(lines) == 4000 and all(
        str(line_id) == text for line_id, _, text in lines
    )
