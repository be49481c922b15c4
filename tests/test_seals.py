"""Tests for the sealed audit log against pure-Python reference digests. All writes are synthetic."""

import hashlib
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from duebook.operators.governance.seals import (
    SEAL_DATE_COLUMN,
    SealedLog,
    compute_daily_digests,
    verify_seals,
)
from duebook.plans import audit
from duebook.sources.stored import OutputStore
from tests.books import add_file, timestamp_at, change, write_input_tables
from tests.comparing import sort_rows, read_folder_text
from tests.settings import crash_before_table_commit

SECONDS_PER_DAY = 86_400

# Number of leaves in each day's Merkle tree, for six days starting on 2 July.
DAILY_WRITE_COUNTS = [1, 2, 3, 21, 4, 5]
WRITES = [
    change(
        100 * day + 3 * index,
        day * SECONDS_PER_DAY,
        1,
        actor=None if index == 1 else "é|x",
    )
    for day, write_count in enumerate(DAILY_WRITE_COUNTS)
    for index in range(write_count)
]


def hash_parts(*parts):
    return hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()


def expected_seals(writes):
    def hash_leaf(write):
        epoch_micros = (write["changed_at"] - datetime(1970, 1, 1)) // timedelta(
            microseconds=1
        )
        actor = write["actor"] or "sqlite_session_user"
        return hash_parts(
            write["change_id"],
            epoch_micros,
            write["target_table"],
            write["operation"],
            actor,
        )

    chain_digest = ""
    sorted_writes = sorted(writes, key=lambda write: write["change_id"])
    for day in sorted({write["received_at"].date() for write in writes}):
        nodes = leaves = [
            hash_leaf(write)
            for write in sorted_writes
            if write["received_at"].date() == day
        ]
        while len(nodes) > 1:
            pairs = [nodes[start : start + 2] for start in range(0, len(nodes), 2)]
            nodes = [
                hash_parts("".join(pair)) if pair[1:] else pair[0] for pair in pairs
            ]
        chain_digest = hash_parts(chain_digest, day, nodes[0])
        yield day, len(leaves), nodes[0], chain_digest


@pytest.fixture(scope="module")
def sealed(spark, tmp_path_factory):
    store = OutputStore(spark, tmp_path_factory.mktemp("log"))
    read_event = change(9999, 0, 1, "READ")
    feed = [*reversed(WRITES), *WRITES[:9], read_event]
    data_dir = write_input_tables(tmp_path_factory.mktemp("book"), change_feed=feed)
    audit.audit_log_seals(spark, data_dir, output_dir=store.folder)
    return store


def test_seals_match_reference_merkle_tree_regardless_of_subtree_height(sealed):
    log = SealedLog(sealed)
    expected = list(expected_seals(WRITES))
    assert sorted(sort_rows(log.seals.read())) == expected
    assert sorted(sort_rows(compute_daily_digests(log.entries(), height=1))) == [
        seal[:3] for seal in expected
    ]
    assert "example" not in read_folder_text(sealed.folder)


def test_verify_seals_reports_tampering_type_per_day(sealed):
    log = SealedLog(sealed)
    tampered_actor = expr("IF(id = 330, NULL, actor)")
    entries_df = log.entries()
    seals_df = log.seals.read()
    backdated_df = entries_df.filter("id = 0").withColumn(
        SEAL_DATE_COLUMN, lit(date(2026, 6, 1))
    )
    tampered_df = entries_df.filter("id NOT IN (0, 203)").withColumn(
        "actor", tampered_actor
    )
    tampered_df = tampered_df.union(entries_df.filter("id = 100")).union(backdated_df)
    forged_seals_df = seals_df.withColumn(
        "day_digest", expr(f"IF(day({SEAL_DATE_COLUMN}) = 6, 'ab', day_digest)")
    )
    assert [
        row[1:] for row in sorted(sort_rows(verify_seals(tampered_df, forged_seals_df)))
    ] == [
        (0, 1, "missing_seal"),
        (1, 0, "entries_removed"),
        (2, 3, "entries_added"),
        (3, 2, "entries_removed"),
        (21, 21, "entries_altered"),
        (4, 4, "forged_seal"),
        (5, 5, "intact"),
    ]


def test_truncated_hash_chain_is_detected_only_by_trusted_digest(
    spark, sealed, tmp_path, output_dir
):
    def run_tamper_check(trusted_digest):
        options = {
            "output_dir": output_dir,
            "seals_dir": truncated_dir,
            "trusted_digest": trusted_digest,
        }
        audit.audit_tamper_check(spark, sealed.folder, **options)
        return OutputStore(spark, output_dir).table("tamper_verdict").read().first()

    truncated_dir = str(tmp_path / "cut")
    chain_digests = [seal[3] for seal in expected_seals(WRITES)]
    SealedLog(sealed, truncated_dir).seals.append(
        SealedLog(sealed).seals.read().filter(F.day(SEAL_DATE_COLUMN) < 7)
    )
    assert run_tamper_check(chain_digests[-2]) == (5, 0, False, "pass")
    assert run_tamper_check(chain_digests[-1]) == (5, 0, True, "fail")


def test_sealing_is_append_only_and_assigns_late_write_to_first_unsealed_day(
    spark, book, output_dir
):
    def seal_log(**options):
        seals_df = audit.audit_log_seals(
            spark, data_dir, output_dir=output_dir, **options
        )
        return sorted(sort_rows(seals_df))

    def snapshot_files():
        return {path: path.read_bytes() for path in Path(output_dir).rglob("*.parquet")}

    data_dir = book(change_feed=WRITES[:3])
    late_write = change(50, 0, 1)
    assert seal_log(through=date(2026, 7, 2)) == list(expected_seals(WRITES[:1]))
    files_before = snapshot_files()
    add_file(data_dir, "change_feed", [late_write, *WRITES[3:6]])
    with crash_before_table_commit("audit_seals"):
        seal_log()
    expected = list(
        expected_seals(
            [*WRITES[:6], late_write | {"received_at": timestamp_at(SECONDS_PER_DAY)}]
        )
    )
    assert seal_log() == expected
    files_after = snapshot_files()
    assert (
        seal_log() == expected
        and files_before.items() < files_after.items() == snapshot_files().items()
    )
    assert {
        row.verdict for row in audit.audit_tamper_check(spark, output_dir).collect()
    } == {"intact"}
