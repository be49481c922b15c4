"""Test operators on a synthetic corpus of short documents and one larger than SLICE_BYTES.

Content to detect is placed at the end of the long document, so truncating it fails the test.
"""

import pytest

import corpus_pipeline
from duebook.llm import backoff, byte_bpe, chat, language, packing, sharding, simhash
from duebook.llm.exact_dedup import deduplicate
from duebook.llm.fertility import evaluate_quality
from duebook.llm.fill_in_middle import fill_in_middle, restore_text
from duebook.llm.filter_audit import audit_filters
from duebook.llm.line_templates import drop_template_lines
from duebook.llm.personal_data import find_personal_data
from duebook.llm.vocabularies import resolve_tokenizer_path
from duebook.llm.workers import SLICE_BYTES
from duebook.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.samples import sort_rows_null_safe, documents, generate_text
from tests.llm.test_backoff import expected_scores
from tests.llm.test_exact_dedup import expected_matches
from tests.llm.test_fertility import expected_counts
from tests.llm.test_filter_audit import LABELS_SCHEMA, expected_audit
from tests.llm.test_packing import expected_pieces
from tests.llm.test_simhash import fingerprint, to_signed_int64

SYLLABLES = "ka lo mi ren tas ou ver in the schö ber ung ein keit ment ier da"
LABELLED_SCHEMA = "doc_id long, text string, lang string"
LONG_DOC_ID = 5


def generate_sample_text(seed, num_words):
    return generate_text(seed, num_words, SYLLABLES)


@pytest.fixture(scope="module")
def long_text():
    text = "\n".join(generate_sample_text(100 + line, 100_000) for line in range(10))
    assert len(text.encode()) > SLICE_BYTES
    return text


@pytest.fixture(scope="module")
def rows(long_text):
    return [
        (
            doc_id,
            long_text if doc_id == LONG_DOC_ID else generate_sample_text(doc_id, 90),
        )
        for doc_id in range(12)
    ]


def test_drops_template_footer_after_long_text(spark, rows):
    rows_with_footer = [
        (doc_id, f"{text}\nSeen by {doc_id} readers") for doc_id, text in rows
    ]
    cleaned = drop_template_lines(documents(spark, rows_with_footer)).select(
        "doc_id", "text"
    )
    assert sort_rows_null_safe(cleaned) == sort_rows_null_safe(
        [rows_with_footer[0], *rows[1:]]
    )


def test_byte_bpe_round_trips_long_text(spark, rows):
    ranks_file = resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode(
        byte_bpe.encode(documents(spark, rows), ranks_file), ranks_file
    )
    assert {row.doc_id: row.decoded.decode() for row in decoded.collect()} == dict(rows)


def test_shards_text_larger_than_bucket(spark, rows):
    docs = documents(spark, rows).select("doc_id", "text")
    sharded = sharding.shuffle_into_shards(docs, 4, bucket_bytes=1 << 20).collect()
    assert {row.doc_id: row.text for row in sharded} == dict(rows)
    assert sorted((row.shard, row.slot) for row in sharded) == [
        divmod(n, 3) for n in range(12)
    ]


def test_chat_audit_parses_long_reply(spark, long_text):
    reply = f"{long_text} </turn>"
    messages = [("user", "go"), ("assistant", reply), ("user", "?"), ("assistant", "!")]
    turns = spark.createDataFrame(
        [(1, index, *message) for index, message in enumerate(messages)],
        "conv_id long, turn long, role string, text string",
    )
    (audit_row,) = chat.audit_examples(chat.prefix_target_examples(turns)).collect()
    assert (audit_row.n_turns, audit_row.loss_chars) == (4, len(reply) + 1)


def test_backoff_scores_all_words(spark, rows):
    assert_same_rows(
        backoff.score_documents(documents(spark, rows)), expected_scores(rows)
    )


def test_packing_preserves_all_tokens(spark, rows):
    packed = packing.pack_documents(
        documents(spark, rows), resolve_tokenizer_path("byte_bpe_50k.json")
    )
    chunks = packed.select("doc_id", "piece", "start", "length", "ids_crc32")
    assert sort_rows_null_safe(chunks) == sort_rows_null_safe(
        expected_pieces(rows, 2048)
    )


def test_quality_metrics_count_all_words(spark, rows):
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    metrics = evaluate_quality(documents(spark, rows)).select(columns)
    assert_same_rows(
        metrics, [(doc_id, *expected_counts(text)) for doc_id, text in rows]
    )


def test_simhash_finds_near_duplicate_of_long_text(spark, rows, long_text):
    docs = documents(spark, [*rows, (99, f"{long_text} more")])
    results_by_id = {
        row.doc_id: row for row in simhash.near_duplicate_components(docs).collect()
    }
    assert results_by_id[LONG_DOC_ID].fingerprint == to_signed_int64(
        fingerprint(long_text)
    )
    components = {doc_id: row.component_id for doc_id, row in results_by_id.items()}
    assert components == {doc_id: doc_id for doc_id, _ in rows} | {99: LONG_DOC_ID}


def test_detects_language_switch_at_end_of_long_text(spark, long_text):
    def generate_cyrillic_text(seed):
        return generate_text(seed, 200, "да ко при мир вет")

    training_rows = [
        (seed, generate_sample_text(seed, 200), "aa") for seed in range(20)
    ]
    training_rows += [
        (20 + seed, generate_cyrillic_text(seed), "cc") for seed in range(20)
    ]
    model = language.fit_language_model(
        documents(spark, training_rows, LABELLED_SCHEMA)
    )
    docs = documents(spark, [(1, f"{long_text} {generate_cyrillic_text(99)}")])
    (predicted,) = language.identify_languages(docs, model).collect()
    assert predicted.lang_pred == "aa" and predicted.spans[-1].lang == "cc"


def test_exact_dedup_distinguishes_texts_by_last_character(spark, rows, long_text):
    rows_with_variants = [
        *rows,
        (98, long_text.replace("\n", " \n")),
        (99, f"{long_text}!"),
    ]
    assert sort_rows_null_safe(
        deduplicate(documents(spark, rows_with_variants))
    ) == sort_rows_null_safe(expected_matches(rows_with_variants))


def test_detects_email_at_end_of_long_text(spark, long_text):
    email, start = "ann@x.example", len(long_text) + 1
    (result,) = find_personal_data(
        documents(spark, [(1, f"{long_text} {email}")])
    ).collect()
    spans = [
        (span.kind, span.start, span.end)
        for span in result.spans
        if span.kind != "term"
    ]
    assert spans == [("email", start, start + len(email))]


def test_symbol_at_end_of_long_text_fails_filter(spark, rows, long_text):
    rows_with_source = [
        (*row, "web") for row in [*rows, (98, long_text), (99, f"{long_text} #")]
    ]
    labels = [(99, 1, 0)]
    docs = documents(spark, rows_with_source, "doc_id long, text string, source string")
    audit = audit_filters(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert sort_rows_null_safe(audit) == sort_rows_null_safe(
        expected_audit(rows_with_source, labels)
    )


def test_fill_in_middle_round_trips_long_text(spark, long_text):
    examples = fill_in_middle(
        documents(spark, [(doc_id, long_text) for doc_id in range(3)])
    )
    restored = examples.select("n", "form", restore_text("text", "form")).collect()
    assert {(n, text) for n, _, text in restored} == {(len(long_text), long_text)}
    assert {form for _, form, _ in restored} != {"plain"}


def test_pipeline_preserves_long_text(spark, rows):
    docs = documents(spark, [(*row, "aa") for row in rows], LABELLED_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""))
    chunks = docs.select("doc_id", "piece", "start", "length", "ids_crc32")
    assert sort_rows_null_safe(chunks) == sort_rows_null_safe(
        expected_pieces(rows, 2048)
    )
