import csv
import io
import json
from datetime import datetime

import pytest

from tests.odd_book import EDGE_CASE_STRINGS, DST_GAP_TIME
from tests.support import (
    DuckDBRunner,
    assert_same_rows,
    exported,
    create_df,
    collect_tuples,
    write_book,
)
from tradeloom import Book, Warehouse, schemas
from tradeloom.plans import queries
from tradeloom.plans.loading import LoadedExtracts, run_loading
from tradeloom.sources import extracts
from tradeloom.sources.catalog import publish_export, publish_unchecked, unpublish
from tradeloom.sources.tsv import read_tsv, record_text, write_tsv

SCHEMA = "first string, time timestamp_ntz, number double, whole int, flag boolean, last string"
ROWS = [
    *(
        (text, DST_GAP_TIME, -1e-7, -5, True, text)
        for text in [*EDGE_CASE_STRINGS, '"', '""', '\\"', "\n", "\r", "x" * 9000]
    ),
    (None, datetime(1970, 1, 1, 0, 0, 0, 120), 1.2345678901234567e300, 0, False, None),
    (None, None, None, None, None, None),
]


def test_strings_are_quoted_only_when_needed(spark):
    df = create_df(
        spark,
        SCHEMA,
        [
            ("", datetime(2024, 1, 2, 3, 4, 5, 600), 1.5, None, True, " a\\ "),
            {"last": 'a"b'},
        ],
    )
    expected = ['""\t2024-01-02 03:04:05.0006\t1.5\t\ttrue\t a\\ ', '\t\t\t\t\t"a""b"']
    assert [
        text for (text,) in collect_tuples(df.select(record_text(df.schema)))
    ] == expected


def test_export_is_lossless_and_replaces_previous_export(spark, tmp_path):
    df = create_df(spark, SCHEMA, ROWS)
    warehouse = Warehouse(spark, str(tmp_path / "it's exported"))
    export_dirs = []
    for export_df in (df.union(df).repartition(5), df):
        with warehouse.change() as txn:
            export_dirs.append(txn.export("awkward", export_df))
    latest_dir = warehouse.snapshot().exports["awkward"]
    assert export_dirs == [*warehouse.obsolete_folders(), latest_dir]
    assert_same_rows(read_tsv(spark, latest_dir, df.schema), ROWS)
    assert json.loads(
        (tmp_path / "it's exported/exports/current.json").read_text()
    ) == {"awkward": latest_dir}


def test_publish_replaces_existing_table_or_view_and_drop_preserves_files(
    spark, tmp_path
):
    df = create_df(spark, SCHEMA, ROWS)
    export_dir = str(tmp_path / "it's exported")
    write_tsv(df, export_dir)
    spark.range(1).write.option("path", str(tmp_path / "older")).saveAsTable("awkward")
    for publish in (publish_export, publish_unchecked, publish_export):
        assert_same_rows(
            spark.table(publish(spark, "awkward", df.schema, export_dir)), ROWS
        )
    spark.sql("DROP TABLE awkward")
    publish_unchecked(spark, "awkward", df.schema, export_dir)
    unpublish(spark, "awkward")
    assert not spark.catalog.listTables(pattern="awkward*")
    assert_same_rows(read_tsv(spark, export_dir, df.schema), ROWS)
    assert spark.read.parquet(str(tmp_path / "older")).count() == 1


def test_published_table_tracks_only_exports_from_owning_warehouse(spark, tmp_path):
    warehouse_a = Warehouse(spark, str(tmp_path / "the first"))
    warehouse_b = Warehouse(spark, str(tmp_path / "second"))

    def export(warehouse, count, publish=False):
        with warehouse.change() as txn:
            txn.export("followed", spark.range(count))
            if publish:
                txn.publish("followed", spark.range(0).schema)

    export(warehouse_a, 1, publish=True)
    export(warehouse_a, 2)
    assert (
        spark.table("followed").count() == 2
        and len(warehouse_a.obsolete_folders()) == 1
    )
    export(warehouse_b, 3, publish=True)
    export(warehouse_a, 4)
    assert (
        spark.table("followed").count() == 3
        and len(warehouse_a.obsolete_folders()) == 2
    )

    # A table missing from this catalog may exist in another application's, so its export is not yet obsolete.
    spark.sql("DROP TABLE followed")
    export(warehouse_b, 5)
    assert warehouse_b.obsolete_folders() == []
    with warehouse_b.change() as txn:
        txn.unpublish("followed")
    assert len(warehouse_b.obsolete_folders()) == 1


def test_write_and_publish_fail_instead_of_deleting_existing_data(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_tsv(spark.range(1), str(tmp_path))
    spark.range(1).write.saveAsTable("taken_files")
    with pytest.raises(ValueError, match="not an external table"):
        publish_export(spark, "taken", schemas.BLOCKS, str(tmp_path))
    assert (
        spark.table("taken_files").count() == 1 and (tmp_path / "precious.txt").exists()
    )


def test_entity_master_export_round_trips(spark, odd_book, tmp_path):
    queries.export_entity_master(spark, odd_book, output=str(tmp_path))
    export_df = exported(
        Warehouse(spark, str(tmp_path)), "entity_master", schemas.MASTER
    )
    assert_same_rows(export_df, Book(spark, odd_book).master)


def test_loaded_extracts_match_python_csv_reader(
    spark, sample_book, tmp_path, monkeypatch
):
    monkeypatch.setattr(extracts, "RECORDS_PER_FILE", 100)
    records = DuckDBRunner(sample_book).rows(
        "SELECT file_name, extract_name, record_no, record_text FROM extract_records"
    )
    # Edge-case records that a naive parser would trim, unescape, split or skip.
    edge_cases = [
        "Amt. (net),b",
        ' x ,"1,\r\n""2"""',
        '\\,"\\"',
        ",",
        '"",#',
        "#,\\N",
        "lonely",
        " ",
        "1,2,3",
        "1,2,",
    ]
    records += [
        ("odd 1/2.csv", "odd", record_no, text)
        for record_no, text in enumerate(edge_cases)
    ]
    records += [("empty.csv", "empty", 0, "only,header")]
    book_path = write_book(tmp_path / "book", extract_records=records)

    profile_df = queries.load_raw_extracts(
        spark, book_path, output=str(tmp_path / "out")
    )

    warehouse = Warehouse(spark, str(tmp_path / "out"))
    expected = []
    for name in {record[1] for record in records}:
        parsed = [
            (n, next(csv.reader(io.StringIO(text, newline=""))))
            for _, extract, n, text in records
            if extract == name
        ]
        header = min(parsed)[1]
        data_rows = [fields for record_no, fields in parsed if record_no]
        valid_rows = [
            tuple(fields) for fields in data_rows if len(fields) == len(header)
        ]
        assert_same_rows(warehouse.read(f"raw_{name}"), valid_rows)
        for position, column in enumerate(header):
            values = [row[position] for row in valid_rows]
            lengths = [len(value) for value in values]
            metrics = (
                len(values),
                values.count(""),
                len(set(values)),
                sum(lengths),
                max(lengths, default=0),
            )
            expected.append((name, column, *metrics, len(data_rows) - len(valid_rows)))
    assert_same_rows(profile_df, expected)
    assert_same_rows(
        warehouse.read("rejected_odd").select("record_text"), list(zip(edge_cases[-4:]))
    )


def test_loaded_registry_records_are_numbered_in_file_order(spark, tmp_path):
    header = schemas.RAW_ENTITIES.names[1:]
    for file_name, leis in {"a.csv": "z", "b.csv": "yxwv", "c.csv": "ut"}.items():
        with open(tmp_path / file_name, "w", newline="") as file:
            writer = csv.DictWriter(file, header)
            writer.writeheader()
            writer.writerows({"ns1_lei": lei, "ns1_relatedlei": "last"} for lei in leis)
    warehouse = Warehouse(spark)
    run_loading({"entities": f"{tmp_path}/*.csv"}, warehouse)
    loaded_df = LoadedExtracts(warehouse).read("raw_entities").orderBy("line_no")
    assert collect_tuples(
        loaded_df.select("ns1_lei", "ns1_city", "ns1_relatedlei")
    ) == [(lei, "", "last") for lei in "zyxwvut"]


def test_missing_extract_leaves_warehouse_unchanged(spark, tmp_path):
    (tmp_path / "blocks.csv").write_text("a,b\n1,2\n")
    warehouse = Warehouse(spark)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_loading(
            {"blocks": f"{tmp_path}/blocks.csv", "entities": f"{tmp_path}/absent.csv"},
            warehouse,
        )
    assert warehouse.snapshot().tables == {}
