"""Test the conditional random field (CRF) and language identification on synthetic languages."""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm import jobs, language
from duebook.llm.chain_crf import forward_backward
from duebook.llm.corpus import read_table
from tests.llm.samples import (
    sort_rows_null_safe,
    documents,
    make_edge_case_rows,
    generate_text,
)

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ka lo mi ren tas",
    "bb": "zu schö ber ung ein",
    "cc": "да ко при мир вет",
}


def generate_language_text(lang, seed, n_words):
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(lang, seed, 80), lang)
        for lang in SYLLABLES
        for seed in range(60)
    ]
    invalid_rows = [
        (1, None, "aa"),
        (2, "123", "bb"),
        (3, generate_language_text("aa", 0, 50), None),
    ]
    return language.fit_language_model(documents(spark, rows + invalid_rows, SCHEMA))


@pytest.mark.parametrize("piece_items", [1, 2, 3, 100])
def test_forward_backward_matches_brute_force_marginals(piece_items):
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 4, 9, 11])
    scores = 3 * rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in zip(offsets, offsets[1:]):
        positions = np.arange(start, end)
        paths = [
            np.array(path, int) for path in product(range(3), repeat=len(positions))
        ]
        weights = np.exp(
            [
                scores[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = forward_backward(scores, offsets, transitions, piece_items)
    assert np.allclose(posterior.labels, marginals) and np.allclose(
        posterior.transitions, transition_counts
    )


def test_model_prefers_same_language_transitions(model):
    assert model.languages == list(SYLLABLES)
    assert model.transitions.argmax(axis=1).tolist() == [0, 1, 2]
    assert model.lexicon_weights.argmax(axis=1).tolist() == [0, 1, 2]


def test_stratified_sampling_fills_label_quotas_despite_duplicates(spark):
    texts = [
        (generate_language_text(lang, seed, 20), lang)
        for lang in ("aa", "bb")
        for seed in range(100)
    ]
    texts += [
        (generate_language_text("aa", 0, 20), "aa"),
        (generate_language_text("cc", 0, 20), "cc"),
    ] * 1000
    texts += [(generate_language_text("cc", 1, 20), "cc")]
    docs_df = documents(
        spark, [(doc_id, *text) for doc_id, text in enumerate(texts)], SCHEMA
    )
    sampling_config = language.SamplingConfig(documents=60)
    label_counts = Counter(
        row.lang for row in language._sample_training_rows(docs_df, sampling_config)
    )
    assert label_counts == {"aa": 20, "bb": 20, "cc": 2}
    assert language.fit_language_model(docs_df, sampling_config).languages == list(
        SYLLABLES
    )


def test_trains_all_labels_on_full_texts_when_labels_exceed_sample_size(spark):
    def make_sentence(lang_idx, seed):
        return generate_text(
            seed,
            20,
            " ".join(chr(0x4E00 + 3 * lang_idx + offset) for offset in range(3)),
        )

    # The text that distinguishes the languages appears only after a long non-alphabetic prefix.
    rows = [
        (lang_idx, "0 " * 1000 + make_sentence(lang_idx, seed), f"l{lang_idx}")
        for lang_idx in range(130)
        for seed in range(3)
    ]
    sampling_config = language.SamplingConfig(documents=100, per_label=2)
    fitted_model = language.fit_language_model(
        documents(spark, rows, SCHEMA), sampling_config
    )
    predictions = fitted_model.predict(
        pa.array([make_sentence(lang_idx, 9) for lang_idx in range(130)])
    )
    assert predictions["lang_pred"].to_pylist() == [
        f"l{lang_idx}" for lang_idx in range(130)
    ]
    assert predictions["score"].min() >= language.MIN_SCORE


def test_score_equals_expected_letter_share_over_all_label_sequences(spark, model):
    words = pa.array(["xq", "kaber", "zulo", "w"])
    scores = model.scores(
        language._ngram_features(words), model.listings(words)
    ).astype(float)
    votes = np.zeros(3)
    word_lengths = [len(word) for word in words.to_pylist()]
    for path in map(np.array, product(range(3), repeat=4)):
        weight = np.exp(
            scores[range(4), path].sum() + model.transitions[path[:-1], path[1:]].sum()
        )
        np.add.at(votes, path, weight * np.array(word_lengths))
    docs_df = documents(spark, [(1, "Xq, 12 ka-ber ZULO w!")])
    (row,) = language.identify_languages(docs_df, model).collect()
    assert row.lang_pred == model.languages[votes.argmax()]
    assert row.score == pytest.approx(votes.max() / votes.sum(), rel=1e-4)


def test_missing_label_column_defaults_to_undetermined(spark):
    assert language.fit_language_model(
        documents(spark, [(1, "some text")])
    ).languages == ["und"]


def test_labels_code_switched_text_without_truncation(spark, model):
    text = " ".join(
        [
            generate_language_text("aa", 100, 10),
            "42",
            generate_language_text("cc", 101, 5),
            generate_language_text("bb", 102, 20_000),
        ]
    )
    mislabelled_df = documents(spark, [(1, text, "aa")], SCHEMA)
    (row,) = language.identify_languages(mislabelled_df, model).collect()
    assert row.spans == [(0, 9, "aa"), (11, 15, "cc"), (16, 20_015, "bb")]
    assert row.lang_pred == "bb" and 0.99 < row.score < 1


def test_edge_case_rows_are_undetermined_unless_they_contain_letters(spark, model):
    rows = [*make_edge_case_rows(), (50, "12 + 3 = ²½ Ⅷ 😀")]
    predictions = language.identify_languages(documents(spark, rows), model).collect()
    assert sort_rows_null_safe(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == sort_rows_null_safe(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert all(
        r.score == 0 if r.lang_pred == "und" else 0.33 < r.score <= 1
        for r in predictions
    )


def test_drops_mixed_and_unselected_languages(spark, model):
    mixed_text = " ".join(generate_language_text(lang, 103, 30) for lang in SYLLABLES)
    texts = [
        generate_language_text("aa", 104, 9),
        generate_language_text("bb", 105, 9),
        mixed_text,
        "",
    ]
    docs_df = documents(spark, list(enumerate(texts, 1)))
    assert sort_rows_null_safe(
        language.filter_by_language(docs_df, model)
    ) == sort_rows_null_safe(docs_df.filter("doc_id < 3"))
    single_language_df = language.filter_by_language(docs_df, model, languages=["bb"])
    assert sort_rows_null_safe(single_language_df.select("doc_id")) == [(2,)]


@pytest.mark.parametrize("rows", [[], [(1, "unlabelled text", None)]])
def test_model_without_labels_predicts_undetermined_and_drops_no_rows(spark, rows):
    docs_df = documents(spark, rows, SCHEMA)
    untrained_model = language.fit_language_model(docs_df)
    assert (
        language.identify_languages(docs_df, untrained_model)
        .filter("lang_pred <> 'und'")
        .isEmpty()
    )
    assert language.filter_by_language(docs_df, untrained_model).count() == len(rows)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_book, tmp_path
):
    docs_df = read_table(spark, sample_book)
    true_labels = dict(docs_df.select("doc_id", "lang").collect())
    masked_label_expr = "IF(crc32(string(doc_id)) % 4 = 2, 'leak', lang) AS lang"
    docs_df.selectExpr("doc_id", "text", masked_label_expr).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = jobs.language_predictions(spark, str(tmp_path)).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(true_labels)
        and 0.2 < len(is_correct) / len(true_labels) < 0.3
    )
    assert np.mean(is_correct) >= 0.98
