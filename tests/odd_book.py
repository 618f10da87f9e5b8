"""Build a copy of a book with injected nulls, malformed values and duplicates. All injected values are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import write_book
from tradeloom.sources.book import TABLES

NON_NULL_COLUMNS = {"line_no", "uid", "gmei_publicationdatetime", "manual_lei"}

# A wall-clock time that does not exist in New York because of the DST transition.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)

EDGE_CASE_STRINGS = [
    "",
    " ",
    ' "quoted" ',
    "tab\there",
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "\\N",
    "İß𝒳Ａ",
    "#x",
]
EDGE_CASE_NUMBERS = [
    "1e999",
    "NaN",
    "1d",
    "0x1p3",
    " ",
    "5.",
    ".5",
    "+7",
    "2147483648",
    "12\n",
    "٣",
    "-0",
]


def _inject_nulls(
    rows: list[dict], rng: random.Random, excluded_columns: set[str]
) -> None:
    for row in rows:
        for column in sorted(row.keys() - excluded_columns):
            if rng.random() < 0.015:
                row[column] = None


def _inject_values(
    rows: list[dict], rng: random.Random, column: str, values: list
) -> None:
    for row, value in zip(rng.sample(rows, len(values)), values):
        row[column] = value


def write_edge_case_book(source_dir: str, output_dir: Path) -> str:
    rng = random.Random(7)
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in TABLES
    }
    entities = tables["raw_entities"]
    master = tables["entity_master"]
    blocks = tables["block_trades"]
    for name in (
        "raw_entities",
        "raw_blocks",
        "raw_allocations",
        "entity_master",
        "trade_allocations",
    ):
        _inject_nulls(tables[name], rng, NON_NULL_COLUMNS)
    _inject_nulls(blocks, rng, {"tradedatetime"})

    _inject_values(entities, rng, "ns1_legalname", EDGE_CASE_STRINGS)
    _inject_values(
        entities,
        rng,
        "lastupdatedate",
        ["2023-02-29T10:00:00Z", "2024-03-10T02:30:00Z", "2020-01-01T10:00:00.5Z"],
    )
    _inject_values(tables["raw_blocks"], rng, "legal_name", EDGE_CASE_STRINGS)
    _inject_values(tables["raw_blocks"], rng, "amount", EDGE_CASE_NUMBERS)
    _inject_values(
        tables["raw_blocks"],
        rng,
        "tradedatetime",
        ["02-30-24", "2-29-24", " 01-02-24", "3-4-70", "13-01-24"],
    )
    _inject_values(tables["raw_allocations"], rng, "price", EDGE_CASE_NUMBERS)
    _inject_values(master, rng, "legalname", EDGE_CASE_STRINGS)
    _inject_values(master, rng, "lei", ["", ""])
    _inject_values(
        master, rng, "bank_entered_datetime", [DST_GAP_TIME, datetime(2025, 1, 1)]
    )
    _inject_values(
        blocks,
        rng,
        "tradedatetime",
        [DST_GAP_TIME, datetime(2023, 4, 10, 2, 30), datetime(2024, 3, 31, 10, 11, 12)],
    )
    _inject_values(blocks, rng, "trading_desk", ["", ""])
    _inject_values(
        tables["trade_allocations"],
        rng,
        "settlement_date",
        [DST_GAP_TIME, datetime(2024, 6, 13, 23, 59, 59)],
    )
    _inject_values(tables["trade_allocations"], rng, "amount", [-0.0, 0.0])

    original = next(
        row for row in blocks if None not in row.values() and row["block_lei"]
    )
    for i, offset_seconds in enumerate([0, 600, 600.000001, 1200]):
        rebooked_at = original["tradedatetime"] + timedelta(seconds=offset_seconds)
        blocks.append(
            {
                **original,
                "block_trade_id": f"REBOOKED{i % 3}",
                "tradedatetime": rebooked_at,
            }
        )

    malformed_lines = [
        "\t\t",
        " ",
        '2024-03-10 02:30:00\t""\t 12 \tNaN\t"a\t""b"""\t\\N',
        "2024-02-30 10:00:00\t#\t1e999\t1d",
    ]
    for name in ("future_block_lines", "future_allocation_lines"):
        tables[name] += [{"line": line} for line in malformed_lines]
    for name in (
        "raw_blocks",
        "raw_allocations",
        "block_trades",
        "trade_allocations",
        "future_block_lines",
    ):
        tables[name] += rng.sample(tables[name], len(tables[name]) // 25)
    return write_book(output_dir, **tables)
