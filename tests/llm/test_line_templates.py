"""Test template mining against a pure-Python reference. Log lines and names are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from duebook.llm import jobs
from duebook.llm.corpus import read_table
from duebook.llm.line_templates import (
    CELL_TOKENS,
    TemplateRules,
    drop_template_lines,
    find_templates,
)
from tests.llm.samples import (
    sort_rows_null_safe,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def mask_variable_tokens(line):
    tokens = split_words(line)
    is_variable = [bool(re.search("[0-9@/]", token)) for token in tokens]
    words = [
        t
        for t, v in zip(tokens, is_variable)
        if not v and re.search(r"[A-Za-z]|[^\0-\x7f]", t)
    ]
    return tuple(
        "<*>" if v and len(words) >= 2 else t for t, v in zip(tokens, is_variable)
    )


def expected_texts(rows):
    lines = {
        mask_variable_tokens(line)
        for _, text in rows
        for line in (text or "").split("\n")
    } - {()}
    support = Counter(
        (len(line), line[:2], *entry) for line in lines for entry in enumerate(line)
    )

    def build_template(line):
        token_supports = [
            support[len(line), line[:2], *entry] for entry in enumerate(line)
        ]
        min_constant_tokens = min(
            2 + math.ceil(max(len(line) - 2, 0) * 3 / 5), len(line)
        )
        min_support = sorted(token_supports, reverse=True)[min_constant_tokens - 1]
        return tuple(
            token if count >= min_support else "<*>"
            for token, count in zip(line, token_supports)
        )

    templates = {line: build_template(line) for line in lines}
    template_occurrences = defaultdict(list)
    exact_occurrences = defaultdict(list)
    for _, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        for line_no, line in enumerate((text or "").split("\n")):
            if split_words(line):
                template_occurrences[templates[mask_variable_tokens(line)]].append(
                    (text, line_no)
                )
                exact_occurrences[tuple(split_words(line))].append((text, line_no))
    dropped = {
        location
        for occurrences, min_texts in [
            (template_occurrences, 3),
            (exact_occurrences, 2),
        ]
        for locations in occurrences.values()
        if len({text for text, _ in locations}) >= min_texts
        for location in set(locations) - {locations[0]}
    }
    for doc_id, text in rows:
        numbered_lines = list(enumerate((text or "").split("\n")))
        cleaned_text = "\n".join(
            line for line_no, line in numbered_lines if (text, line_no) not in dropped
        )
        yield doc_id, text and cleaned_text, [
            line_no for line_no, _ in numbered_lines if (text, line_no) in dropped
        ]


def test_masks_variable_fields_and_drops_only_recurring_templates(spark):
    names = ["ada", "bob", "cy", "dee"]
    lines = [
        [
            generate_text(doc_id, 12),
            f"Page {doc_id}  of 4",
            f"Posted by {name} in the {name}ville town forum",
            f"{doc_id} | {doc_id + 1}",
            "",
            f"only twice {doc_id}" if doc_id < 2 else name,
        ]
        for doc_id, name in enumerate(names)
    ]
    docs_df = documents(
        spark, [(doc_id, "\n".join(text)) for doc_id, text in enumerate(lines)]
    )
    assert sort_rows_null_safe(find_templates(docs_df).catalog.drop("template_id")) == [
        ("Page <*> of <*>", 4),
        ("Posted by <*> in the <*> town forum", 4),
    ]
    expected_drop_all = [
        (doc_id, "\n".join(text[:1] + text[3:])) for doc_id, text in enumerate(lines)
    ]
    assert sort_rows_null_safe(
        drop_template_lines(docs_df, TemplateRules(keep_first=False))
    ) == sort_rows_null_safe(documents(spark, expected_drop_all))
    expected_keep_first = [(0, "\n".join(lines[0])), *expected_drop_all[1:]]
    assert sort_rows_null_safe(drop_template_lines(docs_df)) == sort_rows_null_safe(
        documents(spark, expected_keep_first)
    )


@pytest.mark.parametrize("cell_tokens", [CELL_TOKENS, 100])
def test_detects_exact_duplicate_lines_of_any_length_across_two_texts(
    spark, cell_tokens
):
    passage = generate_text(1, 51)
    short = generate_text(2, 50)
    dated = generate_text(3, 60)
    common = generate_text(4, 70)
    texts = [
        [passage, short, f"{dated} 1999", f"{common} 1", f"{passage} 7", "Thanks"],
        [short, passage, f"{dated} 2001", f"{common} 1", f"{passage} 7", "Thanks"],
        [f"{common} 2"],
        *[[generate_text(5, 80), generate_text(5, 80)]] * 2,
    ]
    docs_df = documents(
        spark, [(doc_id, "\n".join(text)) for doc_id, text in enumerate(texts)]
    )
    result = find_templates(docs_df, cell_tokens=cell_tokens)
    expected_dropped = [(1, 0), (1, 1), (1, 3), (1, 4), (1, 5), (2, 0)]
    assert (
        sort_rows_null_safe(result.dropped.select("document.id", "line_no"))
        == expected_dropped
    )
    assert sort_rows_null_safe(
        result.catalog.drop("template_id")
    ) == sort_rows_null_safe(
        [
            (passage, 2),
            (short, 2),
            ("Thanks", 2),
            (f"{passage} <*>", 2),
            (f"{common} <*>", 3),
        ]
    )


def test_can_preserve_near_duplicates_while_dropping_boilerplate_and_quotes(spark):
    line_a = generate_text(1, 60)
    line_b = generate_text(2, 60)
    line_c = generate_text(3, 20)
    footer = "All rights reserved"
    texts = [
        [generate_text(4, 90), footer],
        [f"{line_a} old", f"{line_b} old", line_c, footer],
        [f"{line_a} new", f"{line_b} new", line_c, footer],
        [f"{line_a} new", f"{line_b} newer", line_c],
        [generate_text(5, 10), line_c],
    ]
    docs_df = documents(
        spark, [(doc_id, "\n".join(text)) for doc_id, text in enumerate(texts)]
    )
    result = find_templates(docs_df, TemplateRules(spare_near_copies=True))
    assert sort_rows_null_safe(result.dropped.select("document.id", "line_no")) == [
        (1, 3),
        (2, 3),
        (4, 1),
    ]


def test_duplicate_documents_count_once(spark):
    docs_df = documents(
        spark, [(doc_id, "the same\nwhole text") for doc_id in range(5)]
    )
    assert sort_rows_null_safe(drop_template_lines(docs_df)) == sort_rows_null_safe(
        docs_df
    )


@pytest.mark.parametrize("cell_tokens", [CELL_TOKENS, 300])
def test_result_is_independent_of_leaf_size(cluster_like, cell_tokens):
    rng = random.Random(0)

    def make_random_line():
        vocabulary = ["to", "be", "or", "7", "x@y", "-", "é"]
        return " ".join(
            rng.choices(vocabulary, [12, 4, 2, 1, 1, 1, 1], k=rng.randint(0, 8))
        )

    random_rows = [
        (100 + i, "\n".join(make_random_line() for _ in range(6))) for i in range(200)
    ]
    rows = [
        *make_edge_case_rows(),
        *random_rows,
        random_rows[0],
        (None, "to to\nto to"),
    ]
    docs_df = documents(cluster_like, rows)
    cleaned_df = drop_template_lines(docs_df, report_as="gone", cell_tokens=cell_tokens)
    assert cleaned_df.columns == docs_df.columns
    assert sort_rows_null_safe(
        cleaned_df.select("doc_id", "text", "gone")
    ) == sort_rows_null_safe(expected_texts(rows))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n")]])
def test_empty_or_blank_input_is_unchanged(spark, rows):
    assert sort_rows_null_safe(
        drop_template_lines(documents(spark, rows))
    ) == sort_rows_null_safe(documents(spark, rows))


def test_sample_corpus_matches_reference(spark, sample_book):
    rows = read_table(spark, sample_book).select("doc_id", "text").collect()
    cleaned_rows = jobs.template_line_removal(spark, sample_book).collect()
    assert sort_rows_null_safe(row[:3] for row in cleaned_rows) == sort_rows_null_safe(
        expected_texts(rows)
    )
    assert sum(row.n_dropped_lines for row in cleaned_rows) > 100
