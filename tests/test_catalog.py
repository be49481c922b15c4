"""Tests for reloading data behind catalog tables and views. All customers are synthetic."""

import pytest

from duebook.operators.governance import views
from duebook.operators.governance.quality import DataQualityError
from duebook.plans import loading
from duebook.sources.loads import stage_load
from duebook.sources.stored import OutputStore
from tests.books import customer
from tests.comparing import sort_rows, read_folder_text
from tests.settings import crash_before_table_commit


def ids(session, table_name):
    return sorted(
        row[0] for row in session.sql(f"SELECT * FROM {table_name}").collect()
    )


def test_open_session_sees_only_committed_loads(spark, book, output_dir):
    def reload(rows, expected_count):
        return loading.reload_table(
            spark,
            book(customers=rows),
            output_dir=output_dir,
            database="deliveries",
            announced_rows=expected_count,
        )

    assert sort_rows(reload([customer(1), customer(2)], 2)) == [
        ("customers", 2, 2, "accepted", "")
    ]
    view = views.publish_masked_view(spark, "desk", "customers", "deliveries.customers")
    reader_session = spark.newSession()
    assert ids(reader_session, view) == [1, 2]
    reload([customer(3)], 1)
    assert (
        ids(reader_session, view) == ids(reader_session, "deliveries.customers") == [3]
    )

    invalid_loads = {
        "Expected rows 2, loaded 1": [customer(4)],
        "1 rows lack email": [customer(4), customer(5, email=None)],
        "1 keys are repeated": [customer(4), customer(4)],
    }
    for error_message, rows in invalid_loads.items():
        with pytest.raises(DataQualityError, match=error_message):
            reload(rows, 2)
    with crash_before_table_commit("customers"):
        reload([customer(6)], 1)
    assert ids(reader_session, view) == [3]

    reload([], 0)
    assert ids(reader_session, view) == []
    log = OutputStore(spark, output_dir).table("load_log")
    assert {
        row.faults for row in log.read().filter("verdict = 'refused'").collect()
    } == set(invalid_loads)
    assert log.read().count() == 6 and "example" not in read_folder_text(log.path)


def test_catalog_name_resolves_to_last_registered_table(spark, tmp_path):
    first, second = (
        OutputStore(spark, tmp_path / name).table("t") for name in ("token", "it's")
    )
    for start, table in enumerate((first, second)):
        table.replace(spark.range(start, start + 1))
        name = table.register("taken", "numbers")
    first.replace(spark.range(7, 8))
    assert ids(spark, name) == [1]


def test_register_does_not_overwrite_unrelated_table(spark, output_dir):
    spark.range(3).write.saveAsTable("theirs")
    table = OutputStore(spark, output_dir).table("mine")
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="different table"):
        table.register("default", "theirs")
    assert ids(spark, "theirs") == [0, 1, 2]


def test_stage_load_writes_and_collects_metrics_in_one_job(spark, output_dir):
    df = spark.range(0, 100, 1, 4).selectExpr(
        "id", "IF(id % 10 > 0, 'né', NULL) AS text"
    )
    sc = spark.sparkContext
    sc.setJobGroup("counted-load", "a load and its checks")
    load = stage_load(OutputStore(spark, output_dir).table("rows"), df)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert load[1:] == (100, 180, {"id": 0, "text": 10})
    assert load.faults(100, ["id"]) == [] and len(load.faults(99, ["id", "text"])) == 2
    assert len(sc.statusTracker().getJobIdsForGroup("counted-load")) == 1
