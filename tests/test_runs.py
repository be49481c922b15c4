"""Tests for scheduled runs (reruns, failures and invalid input) and the CLI that launches them."""

import inspect
import re
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duebook import cli
from duebook.operators.governance.quality import DataQualityError
from duebook.plans.runs import nightly_risk_run
from duebook.sources.stored import OutputStore
from tests.books import (
    add_file,
    make_customer_chain,
    customer,
    installment,
    merchant,
    plan,
)


@pytest.fixture
def folder(book):
    return book(
        customers=make_customer_chain([1, 2]),
        merchants=[merchant(1, owner_dob="02/03/1970")],
        payment_plans=[plan(1)],
        installments=[installment(1, 1), installment(404, 1)],
    )


def test_nightly_run_fails_on_duplicate_key_or_schema_mismatch(
    spark, folder, output_dir
):
    add_file(folder, "customers", [customer(1)])
    with pytest.raises(DataQualityError, match="primary keys"):
        nightly_risk_run(spark, folder, output_dir=output_dir)
    pq.write_table(
        pa.table({"plan_id": ["1"]}), f"{folder}/payment_plans.parquet/part-000.parquet"
    )
    with pytest.raises(DataQualityError, match="payment_plans.plan_id is not bigint"):
        nightly_risk_run(spark, folder, output_dir=output_dir)
    assert not Path(output_dir).exists()


def test_rerun_overwrites_only_reports_for_its_as_of_date(spark, folder, output_dir):
    def run_reports(as_of):
        cli.main(
            [
                "repayment_report_run",
                folder,
                "--output-dir",
                output_dir,
                "--as-of",
                as_of,
            ]
        )

    run_reports("2026-02-01")
    run_reports("2026-03-01")
    add_file(folder, "payment_plans", [plan(2)])
    run_reports("2026-03-01")
    tables = [
        OutputStore(spark, output_dir).table(f"missed_streaks/as_of=2026-0{month}-01")
        for month in (2, 3)
    ]
    assert [table.read().count() for table in tables] == [1, 2]


def test_cli_masks_pii_columns_in_printed_output(spark, folder, capsys):
    cli.main(["apply_customer_changes", folder])
    stdout = capsys.readouterr().out
    assert "l***@x.example" in stdout and "link1" not in stdout


def test_cli_saves_result(spark, folder, output_dir):
    cli.main(["rolling_collections", folder, "--days", "7", "--save", output_dir])
    assert spark.read.parquet(output_dir).first().rolling_7d_collected == 10.0


def test_cli_sorts_and_limits_printed_rows(spark, book, capsys):
    data_dir = book(payment_plans=[plan(plan_id) for plan_id in (702, 701, 703)])
    for order_args, expected_id in [
        ([], "701"),
        (["--order-by", "plan_id DESC"], "703"),
    ]:
        cli.main(["missed_streaks", data_dir, "--rows", "1", *order_args])
        assert re.findall(r"70\d", capsys.readouterr().out) == [expected_id]


def test_analyst_sql_binds_parameters_and_saves_csv(spark, folder, output_dir):
    query = """SELECT plan_id, email_masked FROM payment_plans
        JOIN masked_customers USING (customer_id) WHERE merchant_id = :merchant"""
    options = [
        "--parameters",
        '{"merchant": 1}',
        "--save",
        output_dir,
        "--format",
        "csv",
    ]
    cli.main(["analyst_sql", folder, query, *options])
    [csv_path] = Path(output_dir).glob("*.csv")
    assert csv_path.read_text() == "plan_id,email_masked\n1,l***@x.example\n"


def test_cli_help_lists_every_job_and_shows_its_docstring(capsys):
    parser = cli.build_parser()
    help_text = parser.format_help()
    for name, job in cli.JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in help_text and inspect.getdoc(job) in capsys.readouterr().out
