"""Test fill-in-the-middle examples against a list-slicing reference and verify round trips."""

import hashlib
import random
import re

import numpy as np
import pytest

from duebook.llm import jobs, jobs_sql
from duebook.llm.fill_in_middle import (
    BlockFenwickTree,
    InfillingConfig,
    fill_in_middle,
    restore_text,
)
from tests.comparing import assert_matches_sql, get_final_plan
from tests.llm.samples import sort_rows_null_safe, documents, make_edge_case_rows

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
}


def expected_example(doc_id, text, rules):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[rules.unit], text)
    digest = hashlib.sha256(
        f"{rules.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    *split_hashes, sample_hash, order_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in rules.sentinels)
        or sample_hash % 100 >= rules.percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    fim_prefix, fim_suffix, fim_middle = map(
        "".join, zip(rules.sentinels, (prefix, suffix, middle))
    )
    form, context = (
        ("spm", fim_suffix + fim_prefix)
        if order_hash % 100 < rules.spm_percent
        else ("psm", fim_prefix + fim_suffix)
    )
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        context + fim_middle,
        text,
    )


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 128, 1000, 4096])
@pytest.mark.parametrize("density", [0.003, 0.3, 1])
def test_fenwick_tree_matches_prefix_sums(size, density):
    samples = np.random.default_rng(size).random((2, size))
    code_point_mask = samples[0] < 0.7
    unit_mask = code_point_mask & (samples[1] < density)
    tree = BlockFenwickTree(unit_mask, code_point_mask)
    prefix_sums = np.pad(
        np.cumsum([unit_mask, code_point_mask], axis=1), ((0, 0), (1, 0))
    )
    assert np.array_equal(tree.before(np.arange(size + 1)), prefix_sums)
    unit_offsets = np.append(np.flatnonzero(unit_mask), size)
    assert np.array_equal(
        tree.points_in(np.arange(len(unit_offsets))), prefix_sums[1, unit_offsets]
    )


@pytest.mark.parametrize(
    "rules",
    [
        InfillingConfig(),
        InfillingConfig("word", percent=100, spm_percent=50, seed=7),
        InfillingConfig("line", sentinels=("«pre»", "«suf»", "«mid»")),
    ],
)
def test_edge_case_rows_match_reference_splits_and_round_trip(spark, rules):
    rng = random.Random(0)
    fragments = ["<", "P", "S", "M", ">", "«", "mid»", "é", "中", "😀", " ", "\n", "\r"]
    random_rows = [
        (-n, "".join(rng.choices(fragments, k=rng.randint(0, 90)))) for n in range(400)
    ]
    rows = [*make_edge_case_rows(), *random_rows, (70, "a <S> b"), (2**62, "x")]
    examples_df = fill_in_middle(documents(spark, rows), rules)
    actual = sort_rows_null_safe(
        examples_df.withColumn("original", restore_text("text", "form", rules))
    )
    assert actual == sort_rows_null_safe(expected_example(*row, rules) for row in rows)
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}


@pytest.mark.parametrize(
    "sentinels", [("<P>", "<P>", "<M>"), ("ab", "bc", "x"), ("", "S", "M")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(sentinels=sentinels)


def test_empty_input_returns_no_examples(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql_without_shuffle(spark, sample_book):
    examples_df = jobs.infilling_round_trip(spark, sample_book)
    assert_matches_sql(examples_df, jobs_sql.INFILLING_ROUND_TRIP, sample_book)
    assert "Exchange" not in get_final_plan(examples_df)
