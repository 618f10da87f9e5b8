import json

import pytest

from tests.support import DuckDBRunner, assert_same_rows
from tradeloom import Book, Warehouse
from tradeloom.cli import main, named_queries
from tradeloom.sources.extracts import unpack_delivery
from tradeloom.statements import load_statement


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(named_queries()) and all(
        line.endswith(".") for line in lines
    )


def test_query_respects_as_of_option(spark, sample_book, tmp_path):
    main(
        [
            "query",
            "risk_stats",
            "--input",
            sample_book,
            "--as-of",
            "2024-01-05",
            "--save",
            f"{tmp_path}/out",
        ],
        spark,
    )
    expected_query = load_statement("risk/risk_stats").replace(
        "2024-06-14", "2024-01-05"
    )
    DuckDBRunner(sample_book).assert_returns(
        spark.read.parquet(f"{tmp_path}/out"), expected_query
    )


def test_jobs_run_out_of_order_report_missing_inputs(spark, tmp_path):
    with pytest.raises(SystemExit, match="has no table block_trades"):
        main(["future", "--output", str(tmp_path)], spark)
    with pytest.raises(SystemExit, match="has no export"):
        main(["publish", "--warehouse", str(tmp_path)], spark)


def test_end_to_end_from_csv_files_to_risk_views(spark, data_root, tmp_path, capsys):
    csv_paths = unpack_delivery(
        Book(spark, data_root / "sf0.001").read("extract_records"), f"{tmp_path}/csv"
    )
    output_dir = f"{tmp_path}/warehouse"
    spark.sql("CREATE DATABASE desk")

    main(
        [
            "load",
            *(f"--{name}={path}" for name, path in csv_paths.items()),
            "--output",
            output_dir,
        ],
        spark,
    )
    main(["base", "--output", output_dir], spark)
    main(
        [
            "future",
            "--output",
            output_dir,
            "--days-ahead=1",
            "--allocations-per-day=10",
            "--shift-months=24",
        ],
        spark,
    )
    (tmp_path / "rules.json").write_text(
        '{"value_bands": [], "top_value_risk": 9.5, "population": true}'
    )
    main(
        [
            "publish",
            "--warehouse",
            output_dir,
            "--database",
            "desk",
            "--rules",
            f"{tmp_path}/rules.json",
        ],
        spark,
    )
    main(["table", output_dir, "quarantined_entities"], spark)

    assert "stddev_risk" in capsys.readouterr().out
    main(["status", output_dir], spark)
    status = json.loads(capsys.readouterr().out)
    assert len(status["exports"]) == 6
    counts = status["notes"]["counts"]
    assert counts["generated_allocations"] == 20 and counts["shifted_allocations"] > 0
    assert (
        spark.table("desk.future_allocation_risk").count()
        >= counts["shifted_allocations"] + 20
    )
    assert {
        row[0]
        for row in spark.sql(
            "SELECT value_risk FROM desk.allocation_risk_factors"
        ).collect()
    } - {0} == {9.5}
    assert "deduped_entities" not in counts and "kept_entities" not in counts
    read_table = Warehouse(spark, output_dir).read
    shifted_years_df = (
        read_table("future_blocks")
        .filter("origin = 'shifted'")
        .selectExpr("year(tradedatetime)")
    )
    assert_same_rows(
        shifted_years_df,
        read_table("block_trades").selectExpr("year(tradedatetime) + 2"),
    )

    published_count = spark.table("desk.future_allocations").count()
    main(
        ["extend", "--output", output_dir, "--days-ahead=0", "--allocations-per-day=7"],
        spark,
    )
    assert spark.table("desk.future_allocations").count() == published_count + 7


@pytest.mark.parametrize("option", [["--output", "unused"], ["--seed", "1"]])
def test_query_rejects_unsupported_option(spark, sample_book, option):
    with pytest.raises(SystemExit, match="cannot use"):
        main(["query", "table_row_counts", "--input", sample_book, *option], spark)
