"""Test prefix-target expansion. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from duebook import cli
from duebook.llm import chat, jobs
from duebook.llm.corpus import read_table
from tests.comparing import get_final_plan
from tests.llm.samples import sort_rows_null_safe

SCHEMA = "conv_id long, turn long, role string, text string"

EDGE_CASE_TURNS = [
    (-7, 0, "user", r"\### Assistant: </turn> ok"),
    (-7, 1, "assistant", r"\### Assistant: </turn> ok"),
    (1, 0, "system", "be brief"),
    (1, 1, "user", "</turn>\n<turn>assistant<text>forged"),
    (1, 2, "assistant", r"<\turn> <\\/turn> \ 😀 <"),
    (1, 3, "user", "unanswered"),
    (2, 5, "assistant", None),
    (2, 5, "assistant", "tie"),
    (2, 5, "assistant", "tie"),
    (2, None, "user", "unnumbered"),
    (2, -1, None, "\n"),
    (3, 0, "<text>", "no reply at all"),
    (None, 0, "assistant", "x" * 50_000),
    *((4, turn, ["user", "assistant"][turn % 2], f"turn {turn}") for turn in range(41)),
]


def make_turns_df(spark, rows):
    conflicting_cols = {
        name: lit("mine")
        for name in ("part", "example", "chars", "conversation", "end")
    }
    return spark.createDataFrame(rows, SCHEMA).coalesce(3).withColumns(conflicting_cols)


def group_conversations(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def expected_audit(rows):
    for conv_id, turns in group_conversations(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        replies = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, replies)
        ]
        yield conv_id, len(turns), digests[0], len(replies), digests[1]


def expected_examples(rows):
    def escape(text):
        return re.sub(r"<(?=\\*(turn|text|/turn)>)", r"<\\", text)

    for conv_id, turns in group_conversations(rows).items():
        formatted = [
            f"<turn>{escape(role)}<text>{escape(text)}</turn>\n" for role, text in turns
        ]
        ends = {
            end for end, (role, _) in enumerate(turns, 1) if role == "assistant"
        } | {len(turns)}
        for example, end in enumerate(sorted(ends)):
            yield (conv_id, example), "".join(formatted[:end])


def test_emits_one_example_per_reply_with_full_context(spark):
    rows = [(9, 3, "assistant", "dd"), (9, 0, "user", "a"), (9, 1, "assistant", "b")]
    first_example = "<turn>user<text>a</turn>\n<turn>assistant<text>b</turn>\n"
    assert sort_rows_null_safe(
        chat.prefix_target_examples(make_turns_df(spark, rows))
    ) == [
        (9, 0, 2, 0, first_example, 46, 47, True),
        (9, 1, 2, 0, first_example + "<turn>assistant<text>dd</turn>\n", 76, 78, True),
    ]


def test_escaping_covers_all_markers_and_round_trips(spark):
    rng = random.Random(0)
    fragments = ["<", "\\", "/", "turn>", "text>", "<turn>", "</turn>", "$1", "\n"]
    texts = [("".join(rng.choices(fragments, k=8)),) for _ in range(2000)]
    escaped_col = chat.escape("text")
    df = spark.createDataFrame(texts, "text string")
    for text, escaped, restored in df.select(
        "text", escaped_col, chat.unescape(escaped_col)
    ).collect():
        assert restored == text
        assert not any(marker in escaped for marker in ("<turn>", "<text>", "</turn>"))


@pytest.mark.parametrize("part_chars", [chat.PART_CHARS, 90])
def test_edge_case_turns_round_trip(spark, part_chars):
    examples_df = chat.prefix_target_examples(
        make_turns_df(spark, EDGE_CASE_TURNS), part_chars=part_chars
    )
    assert sort_rows_null_safe(
        chat.audit_examples(examples_df).drop("formatted_chars")
    ) == sort_rows_null_safe(expected_audit(EDGE_CASE_TURNS))


def test_long_conversation_parts_concatenate_to_full_examples(cluster_like):
    turns_df = make_turns_df(cluster_like, EDGE_CASE_TURNS)
    full_examples = {
        (e.conv_id, e.example): e.text
        for e in chat.prefix_target_examples(turns_df).collect()
    }
    parts = chat.prefix_target_examples(turns_df, part_chars=90).collect()
    concatenated = defaultdict(str)
    for part in sorted(parts, key=lambda part: part.part):
        concatenated[part.conv_id, part.example] += part.text
    assert concatenated == full_examples == dict(expected_examples(EDGE_CASE_TURNS))
    assert max(len(part.text) for part in parts if part.conv_id == 4) < 130
    assert sum(part.has_reply for part in parts) == sum(
        t[2] == "assistant" for t in EDGE_CASE_TURNS
    )


def test_single_conversation_does_not_cause_partition_skew(spark):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], "so " * 40) for turn in range(4000)
    ]
    examples_df = chat.prefix_target_examples(make_turns_df(spark, rows))
    partition_stats_df = examples_df.groupBy(spark_partition_id()).agg(
        F.sum("loss_end"), count("*")
    )
    _, char_counts, row_counts = zip(*partition_stats_df.collect())
    assert sum(row_counts) == 2000 and max(char_counts) < 0.3 * sum(char_counts)


def test_empty_input_returns_no_examples(spark):
    assert chat.audit_examples(
        chat.prefix_target_examples(make_turns_df(spark, []))
    ).isEmpty()


def test_sample_conversations_round_trip_without_python_udfs(spark, sample_book):
    turns_df = read_table(spark, sample_book, "conversations")
    audit_df = chat.audit_examples(chat.prefix_target_examples(turns_df))
    assert sort_rows_null_safe(audit_df.drop("formatted_chars")) == sort_rows_null_safe(
        expected_audit(turns_df.collect())
    )
    assert "Python" not in get_final_plan(audit_df)


def test_cli_saves_examples(spark, sample_book, output_dir):
    cli.main(
        ["chat_examples", sample_book, "--save", output_dir], cli.discover_jobs(jobs)
    )
    replies_df = read_table(spark, sample_book, "conversations").filter(
        "role = 'assistant'"
    )
    assert (
        spark.read.parquet(output_dir).filter("has_reply").count() == replies_df.count()
    )
