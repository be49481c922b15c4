"""Test the quality rules. The low-quality and foreign-language texts are synthetic."""

import base64
import math
import random
import re
from collections import Counter, defaultdict

import sentencepiece
import tiktoken

from duebook.llm import jobs
from duebook.llm.corpus import read_table
from duebook.llm.fertility import (
    DEFAULT_SCRIPT_THRESHOLDS,
    MARGINS,
    SCRIPT_THRESHOLDS,
    drop_low_quality,
    evaluate_quality,
)
from duebook.llm.vocabularies import SPLIT_PATTERN, read_ranks, resolve_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    sort_rows_null_safe,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string"


def expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if counts[t] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_edge_case_metrics_match_per_word_reference(spark):
    sp_model = sentencepiece.SentencePieceProcessor(
        str(resolve_tokenizer_path("piece_bpe_32k.model"))
    )
    ranks = read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    bpe = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def compute_fertility_metrics(words):
        if not words:
            return None, None, None, None
        ids = [i for word in words for i in sp_model.encode(word.replace("▁", "_"))]
        n_byte_tokens = sum(len(bpe.encode_ordinary(" " + word)) for word in words)
        entropy = sum(
            n / len(ids) * math.log2(len(ids) / n) for n in Counter(ids).values()
        )
        n_chars = sum(map(len, words))
        n_fallback_tokens = sum(sp_model.is_byte(ids))
        return (
            n_chars / len(ids),
            n_chars / n_byte_tokens,
            n_fallback_tokens / len(ids),
            entropy,
        )

    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        ["x"] * 25 + unique_words[:25],
        ["x"] * 26 + unique_words[:25],
    ]
    rows = make_edge_case_rows() + [(50, " ".join(words)) for words in boundary_cases]
    metrics_df = evaluate_quality(documents(spark, rows)).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split(),
        *"chars_per_piece chars_per_byte_token byte_fallback_share token_entropy".split(),
    )
    assert_same_rows(
        metrics_df,
        [
            (i, *expected_counts(t), *compute_fertility_metrics(split_words(t)))
            for i, t in rows
        ],
    )


def test_thresholds_depend_on_language_and_script(spark):
    rng = random.Random(0)
    common_words = "the of and water people house morning simple because little never garden table under"
    rare_syllables = "xu zv kja qo wx ij vy öx"
    han_chars = " ".join(chr(0x4E00 + 7 * i) for i in range(300))
    rows = [
        *((i, generate_text(i, 100, common_words), "aa") for i in range(20)),
        *((20 + i, generate_text(i, 100, rare_syllables), "bb") for i in range(20)),
        (40, generate_text(40, 100, han_chars), "aa"),
        (41, generate_text(41, 100, "при вет мир до ма ко го ро да"), None),
        (100, generate_text(42, 100, rare_syllables), "aa"),
        (
            101,
            " ".join(
                f"{word} | |" for word in generate_text(43, 34, common_words).split()
            ),
            "aa",
        ),
        (
            102,
            " ".join(base64.b64encode(rng.randbytes(9)).decode() for _ in range(100)),
            "aa",
        ),
        (103, " ".join(f"a{chr(0x1F300 + i)}" for i in range(100)), "cc"),
        (104, " ".join(str(rng.random()) for _ in range(100)), "dd"),
        (105, None, None),
    ]
    docs_df = documents(spark, rows, SCHEMA)
    rejection_reasons = {
        row.doc_id: row.rejected_by
        for row in evaluate_quality(docs_df).collect()
        if not row.kept
    }
    assert rejection_reasons == {
        **dict.fromkeys([100, 101, 102], "chars_per_piece"),
        **{103: "script", 104: "script", 105: "base"},
    }
    assert sort_rows_null_safe(drop_low_quality(docs_df)) == sort_rows_null_safe(
        docs_df.filter("doc_id < 100")
    )


def expected_band(values, margin):
    """Return outlier bounds: outward-rounded quartiles extended by max(3 * IQR, margin)."""
    sorted_values = sorted(math.floor(value * 100) for value in values)
    q1 = sorted_values[math.ceil(len(sorted_values) / 4) - 1] / 100
    q3 = (sorted_values[3 * len(sorted_values) // 4] + 1) / 100
    tolerance = max(3 * (q3 - q1), margin.absolute)
    return q1 - max(tolerance, q1 * margin.below), q3 + max(
        tolerance, q3 * margin.above
    )


def expected_retained(metric_rows, languages):
    peer_groups = defaultdict(list)
    for row in metric_rows:
        if not row.base_failed:
            peer_groups[
                languages[row.doc_id], row.script, row.n_words.bit_length()
            ].append(row)
    for (_, script, _), rows in peer_groups.items():
        min_chars_per_piece, max_fallback_share = SCRIPT_THRESHOLDS.get(
            script, DEFAULT_SCRIPT_THRESHOLDS
        )
        bounds = {
            name: expected_band([r[name] for r in rows], MARGINS[name])
            for name in MARGINS
        }
        for row in rows:
            is_prose = (
                row.chars_per_piece >= min_chars_per_piece
                and row.byte_fallback_share <= max_fallback_share
            )
            within_bounds = all(
                low <= row[name] <= high for name, (low, high) in bounds.items()
            )
            if (
                script != "None"
                and row.token_entropy >= 3
                and is_prose
                and within_bounds
            ):
                yield row.doc_id


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(documents(spark, [], SCHEMA)).isEmpty()


def test_sample_corpus_retains_high_quality_and_drops_most_low_quality(
    spark, sample_book
):
    results = jobs.quality_verdicts(spark, sample_book).collect()
    docs = read_table(spark, sample_book).collect()
    expected = [(doc.doc_id, *expected_counts(doc.text)) for doc in docs]
    assert sort_rows_null_safe(row[:7] for row in results) == sort_rows_null_safe(
        expected
    )
    assert not any(row.kept and row.base_failed for row in results)
    retained_ids = expected_retained(results, {doc.doc_id: doc.lang for doc in docs})
    assert {row.doc_id for row in results if row.kept} == set(retained_ids)

    quality_labels = dict(
        read_table(spark, sample_book, "labels").select("doc_id", "quality").collect()
    )
    confusion_matrix = Counter(
        (quality_labels.get(row.doc_id), row.kept)
        for row in results
        if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 2 * confusion_matrix[0, True]
