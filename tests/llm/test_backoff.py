"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
from collections import Counter

import pytest

from duebook.llm import backoff, count_tables, jobs
from duebook.llm.corpus import read_table
from tests.comparing import assert_same_rows, get_final_plan
from tests.llm.samples import documents, make_edge_case_rows, generate_text, split_words


def tokens(text):
    lowercased = (
        "".join(char.lower()[0] for char in word) for word in split_words(text)
    )
    return tuple(word.strip(backoff.PUNCTUATION) for word in lowercased)


def count_ngrams(texts, order):
    return Counter(
        words[start : start + n]
        for words in map(tokens, texts)
        for n in range(1, order + 1)
        for start in range(len(words) - n + 1)
    )


def expected_scores(rows, corpus=None, order=3):
    texts = [text for _, text in rows] if corpus is None else corpus
    counts = count_ngrams(texts, order)
    corpus_word_count = sum(len(split_words(text)) for text in texts)
    for doc_id, text in rows:
        words = tokens(text)
        held_out_counts = count_ngrams([text] if corpus is None else [], order)
        total = max(corpus_word_count - len(words) * (corpus is None), 1)

        def count(ngram, held_out_counts=held_out_counts, total=total):
            return counts[ngram] - held_out_counts[ngram] if ngram else total

        def score(ngram, count=count):
            if not ngram:
                return 1 / count(ngram)
            return (
                count(ngram) / count(ngram[:-1])
                if count(ngram)
                else 0.4 * score(ngram[1:])
            )

        end_positions = range(1, len(words) + 1)
        log_score = float(
            sum(
                math.log10(score(words[max(end - order, 0) : end]))
                for end in end_positions
            )
        )
        seen_ngrams = [
            sum(count(words[end - n : end]) > 0 for end in end_positions if end >= n)
            for n in range(1, order + 1)
        ]
        perplexity = 10 ** (-log_score / len(words)) if words else None
        yield doc_id, len(words), log_score, perplexity, seen_ngrams


def test_score_matches_manual_calculation(spark):
    counts = backoff.count_ngrams(documents(spark, [(1, "a b c"), (2, "A b, d.")]))
    assert sorted(counts.select("n", "count").collect()) == [
        *[(1, 1), (1, 1), (1, 2), (1, 2)],
        *[(2, 1), (2, 1), (2, 2), (3, 1), (3, 1)],
    ]
    (scored,) = backoff.score_documents(
        documents(spark, [(3, "a b c a x")]), counts
    ).collect()
    factors = [2 / 6, 2 / 2, 1 / 2, 0.4**2 * 2 / 6, 0.4**3 / 6]
    assert scored.log10_score == pytest.approx(math.log10(math.prod(factors)))
    assert scored.seen_ngrams == [4, 2, 1]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_leave_one_out_scores_match_reference_on_edge_cases(spark, order):
    rows = make_edge_case_rows(5000)
    scored = backoff.score_documents(documents(spark, rows), order=order)
    assert_same_rows(scored, expected_scores(rows, order=order))


def test_scores_are_independent_of_batching_and_partitioning(spark, monkeypatch):
    monkeypatch.setattr(backoff, "BATCH_BYTES", 1000)
    monkeypatch.setattr(count_tables, "PARTITION_GRAMS", 200)
    rows = [(seed, generate_text(seed)) for seed in range(35)]
    docs = documents(spark, rows)
    corpus = [text for _, text in rows]
    assert_same_rows(backoff.score_documents(docs), expected_scores(rows))
    scored_with_counts = backoff.score_documents(docs, backoff.count_ngrams(docs))
    assert_same_rows(scored_with_counts, expected_scores(rows, corpus))


def test_count_aggregation_and_join_share_one_shuffle(spark):
    rows = [(0, 7, 2), (1, 7, 3), (2, 7, 1), (0, 8, 5), (1, 9, 1)]
    ngrams = spark.createDataFrame(rows, "batch long, gram long, count long")
    total_ngrams = 11 * count_tables.PASSES * count_tables.PARTITION_GRAMS
    joined = count_tables.join_other_batch_counts(
        count_tables.repartition_by_hash(ngrams, total_ngrams)
    )
    assert_same_rows(joined, [(0, 7, 4), (1, 7, 3), (2, 7, 5)])
    plan = get_final_plan(joined)
    assert all(
        node in plan for node in ("ShuffledHashJoin", "HashAggregate", "ReusedExchange")
    )
    assert ", 11), REPARTITION_BY_NUM" in plan and "ENSURE_REQUIREMENTS" not in plan


def test_unioned_count_tables_are_summed(spark):
    corpus = [generate_text(seed) for seed in range(30)]
    splits = [
        documents(spark, list(enumerate(texts))) for texts in (corpus[:9], corpus[9:])
    ]
    counts = backoff.count_ngrams(splits[0]).union(backoff.count_ngrams(splits[1]))
    rows = make_edge_case_rows(500)
    scored = backoff.score_documents(documents(spark, rows), counts)
    assert_same_rows(scored, expected_scores(rows, corpus))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "all alone")]])
def test_handles_empty_and_single_document_corpora(spark, rows):
    assert_same_rows(
        backoff.score_documents(documents(spark, rows)), expected_scores(rows)
    )


def test_sample_corpus_scores_match_reference(spark, sample_book):
    rows = read_table(spark, sample_book).select("doc_id", "text").collect()
    assert_same_rows(jobs.backoff_scores(spark, sample_book), expected_scores(rows))
