"""Tests for CSV loading. The corrupted lines are synthetic."""

from collections import Counter
from pathlib import Path

import pytest

from duebook.operators.governance.quality import DataQualityError
from duebook.plans import loading
from duebook.sources.book import InputTables
from duebook.sources.csv_files import read_csv, write_csv
from duebook.sources.schemas import CORE_SCHEMAS
from duebook.sources.stored import OutputStore
from tests.awkward import generate_edge_case_tables
from tests.books import csv_lines, installment, merchant
from tests.comparing import sort_rows
from tests.settings import override_conf


def test_csv_round_trip_preserves_values(spark, book, tmp_path, output_dir):
    names = ["a\nb", "a\r\nb", "a\rb", "\\", '\\"', '""', "#x", "NA", "null"]
    names += ["\t", "\ufeffx", "a\0b"]
    tables = generate_edge_case_tables()
    tables["merchants"] += [
        merchant(1000 + n, name=name) for n, name in enumerate(names)
    ]
    source = InputTables(spark, book(**tables))
    csv_dir = str(tmp_path / "csv")
    for name, df in source.tables.items():
        write_csv(df, csv_dir, name)
    counts = {name: len(tables[name]) for name in CORE_SCHEMAS}
    for _ in range(2):
        loading.rebuild_book(
            spark, csv_dir, output_dir=output_dir, expected_counts=counts
        )
    for name, df in InputTables(spark, output_dir).tables.items():
        assert df.dtypes == source.table(name).dtypes
        assert sort_rows(df.fillna("")) == sort_rows(source.table(name).fillna(""))


def test_input_views_support_parameterized_sql(spark, book):
    InputTables(
        spark, book(merchants=[merchant(1), merchant(2, name="Two")])
    ).create_views()
    names_df = spark.sql("SELECT name FROM merchants WHERE merchant_id = ?", args=[2])
    assert sort_rows(names_df) == [("Two",)]


def write_csv_files(csv_dir: Path, *plan_lines: str) -> str:
    """Write the five core tables as CSV with CRLF line endings; only plans.csv has data rows."""
    csv_dir.mkdir()
    for name, schema in CORE_SCHEMAS.items():
        lines = [
            ",".join(schema.names),
            *(plan_lines if name == "payment_plans" else ()),
            "",
        ]
        file_name = name.replace("payment_plans", "plans")
        (csv_dir / f"{file_name}.csv").write_bytes("\r\n".join(lines).encode())
    return str(csv_dir)


@pytest.mark.parametrize("product", ['pay "in", 4', 'a\n\n"b",\r\n' + "1,1,1,c\n" * 9])
def test_single_file_is_split_across_partitions(spark, tmp_path, product):
    products = {key: product if key % 3 else "plain" for key in range(999)} | {
        500: product * 200
    }
    escaped = {key: name.replace('"', '""') for key, name in products.items()}
    lines = [
        f'{key},1,1,"{name}",4,40.0,40.0,0,2026-01-15,active'
        for key, name in escaped.items()
    ]
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_conf(spark, small_partition_conf):
        plans_df = read_csv(
            spark, write_csv_files(tmp_path / "csv", *lines, ""), "payment_plans"
        )
        rows = plans_df.selectExpr("*", "spark_partition_id() AS task").collect()
    partition_sizes = Counter(row.task for row in rows)
    assert len(partition_sizes) > 10 and max(partition_sizes.values()) < len(lines) / 3
    assert sorted((row.plan_id, row.product_type, row.status) for row in rows) == [
        (key, name, "active") for key, name in products.items()
    ]


def test_unescaped_quotes_do_not_merge_records(spark, tmp_path):
    names = ['5" disk', '"a\nb"', '3" disk']
    lines = [
        f"{key},1,1,{name},4,1,1,0,2026-01-15,active" for key, name in enumerate(names)
    ]
    plans_df = read_csv(
        spark, write_csv_files(tmp_path / "csv", *lines), "payment_plans"
    )
    assert sort_rows(plans_df.select("product_type")) == [
        ('3" disk',),
        ('5" disk',),
        ("a\nb",),
    ]


@pytest.mark.parametrize("ending", ["n/a,1,0,2026-01-15,active", "1,1"])
def test_malformed_multiline_record_raises(spark, tmp_path, ending):
    csv_dir = write_csv_files(tmp_path / "csv", f'1,1,1,"a\nb",4,{ending}')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, csv_dir, "payment_plans").collect()


def test_failed_load_preserves_existing_data(spark, tmp_path, output_dir):
    def load(name, *lines, **options):
        csv_dir = write_csv_files(tmp_path / name, *lines)
        return loading.rebuild_book(spark, csv_dir, output_dir=output_dir, **options)

    line = "1,1,1,pay_in_4,4,40.0,40.0,0,2026-01-15,active"
    load("good", line)
    with pytest.raises(DataQualityError, match="primary keys"):
        load("repeated", line, line)
    with pytest.raises(DataQualityError, match="primary keys"):
        load("keyless", line[1:])
    with pytest.raises(DataQualityError, match="Expected rows"):
        load("short", expected_counts={"payment_plans": 1})
    with pytest.raises(DataQualityError, match="1 rows lack order_amount_usd"):
        load("amountless", line.replace("40.0", "", 1))
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        load("unreadable", line.replace("40.0", "n/a"))
    assert sort_rows(
        InputTables(spark, output_dir).plans.select("plan_id", "status")
    ) == [(1, "active")]


@pytest.fixture
def delivery(book):
    lines = csv_lines(
        "installments",
        "7,1,1,2026-02-30,n/a,,,0,paid",
        '"007",1,1, 2026-02-30,1.50,,"",0,"pa""id",extra',
        "7,1,2,2026-03-01,2,,,0,paid",
        '8,1,2,"cut',
        "100001,1,1,2026-03-01,2,2026-03-01,2,0,paid",
    )
    unknown_table_lines = csv_lines("plans", "1", first_id=9)
    return book(installments=[installment(1, 1)], csv_lines=lines + unknown_table_lines)


NEW_ROW = (7, 1, 1, " 2026-02-30", 1.5, None, None, 0.0, 'pa"id')


def test_csv_import_stores_typed_rows_and_rejection_reasons(
    spark, delivery, output_dir
):
    for _ in range(2):
        loading.csv_import(spark, delivery, output_dir=output_dir)
    ledger_df = InputTables(spark, output_dir).installments
    assert ledger_df.count() == 2 and NEW_ROW in sort_rows(ledger_df)
    rejected_df = OutputStore(spark, output_dir).table("refused_lines").read()
    assert sort_rows(rejected_df.select("file_name", "line_no", "reason")) == [
        ("installments.csv", 2, "bad_number"),
        ("installments.csv", 4, "duplicate_key"),
        ("installments.csv", 5, "malformed"),
        ("plans.csv", 1, "unknown_table"),
        ("plans.csv", 2, "unknown_table"),
    ]


def test_csv_append_is_idempotent_and_rejects_existing_keys(
    spark, delivery, output_dir
):
    assert sort_rows(
        loading.csv_append_ledger(spark, delivery, output_dir=output_dir)
    ) == [NEW_ROW]
    rejected_df = OutputStore(spark, output_dir).table("refused_ledger_lines").read()
    assert rejected_df.filter("line_no = 6").first().reason == "existing_key"
    assert loading.csv_append_ledger(spark, delivery, output_dir=output_dir).isEmpty()
    ledger_df = InputTables(spark, output_dir).installments
    assert sort_rows(ledger_df) == [tuple(installment(1, 1).values()), NEW_ROW]
