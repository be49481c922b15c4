"""Test the five-stage pipeline end to end. Injected low-quality text and footers are synthetic."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from duebook.llm import byte_bpe
from duebook.llm.corpus import read_table
from duebook.llm.vocabularies import resolve_tokenizer_path
from duebook.sources.scratch import materialize
from tests.llm.samples import (
    sort_rows_null_safe,
    documents,
    make_edge_case_rows,
    generate_text,
)

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ka lo mi ren tas ou ver",
    "bb": "zu schö ber ung ein keit ge",
    "cc": "eau que tion oi ment ier è",
}


def test_each_stage_takes_effect_and_filters_preserve_schema(spark):
    clean_docs = {
        100 * lang_index + seed: (generate_text(seed, 90, syllables), lang)
        for lang_index, (lang, syllables) in enumerate(SYLLABLES.items())
        for seed in range(15)
    }
    rows = [
        (i, f"{text}\nSeen by {i} readers", lang)
        for i, (text, lang) in clean_docs.items()
    ]
    mixed_language_text = " ".join(
        generate_text(50, 30, syllables) for syllables in SYLLABLES.values()
    )
    bad_rows = [
        (901, "too short", "aa"),
        (902, mixed_language_text, None),
        (903, clean_docs[7][0] + " ", "aa"),
    ]
    docs = documents(spark, rows + bad_rows, SCHEMA).withColumn(
        "n_chars", lit(0).cast("long")
    )

    remaining_bad_ids = []
    *filters, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in filters:
        result = materialize(stage(spark, docs, ""))
        assert result.dtypes == docs.dtypes
        docs = result
        remaining_bad_ids.append(
            {row.doc_id for row in docs.collect()} - set(clean_docs)
        )
    assert remaining_bad_ids == [{902, 903}, {903}, {903}, set()]

    expected_texts = {i: text for i, (text, _) in clean_docs.items()} | {0: rows[0][1]}
    assert {d.doc_id: (d.text, d.n_chars) for d in docs.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    chunks = byte_bpe.decode(
        packing_stage(spark, docs, ""), resolve_tokenizer_path("byte_bpe_50k.json")
    ).collect()
    assert {
        chunk.doc_id: chunk.decoded.decode()[:-1] for chunk in chunks
    } == expected_texts


def test_line_dedup_does_not_mask_near_duplicates_or_leave_short_documents(spark):
    def make_text(seed, suffix):
        return (
            "\n".join(generate_text(10 * seed + line, 150 + line) for line in range(4))
            + suffix
        )

    boilerplate = generate_text(999, 30)
    rows = [(doc_id, make_text(doc_id, " old")) for doc_id in range(20)]
    rows += [
        (100 + n, make_text(n, [" new", " old too", " old\nPS"][n % 3]))
        for n in range(20)
    ]
    rows += [
        (200, f"{generate_text(500, 70)}\n{boilerplate}"),
        (201, f"{generate_text(501, 49)}\n{boilerplate}"),
    ]
    rows += [
        (202, f"{generate_text(502, 50)}\n{boilerplate}"),
        (203, boilerplate),
        (204, None),
    ]
    docs = documents(spark, rows)
    simhash_only_ids = set(
        sort_rows_null_safe(
            corpus_pipeline.simhash_near_dedup(spark, docs, "").select("doc_id")
        )
    )
    cleaned = materialize(corpus_pipeline.line_dedup(spark, docs, ""))
    retained_ids = set(
        sort_rows_null_safe(
            corpus_pipeline.simhash_near_dedup(spark, cleaned, "").select("doc_id")
        )
    )
    assert (
        retained_ids == simhash_only_ids - {(201,), (203,)}
        and len(simhash_only_ids) < 28
    )


@pytest.mark.parametrize(
    "rows", [[], [(*row, None) for row in make_edge_case_rows(2000)]]
)
def test_handles_empty_and_edge_case_corpora(spark, tmp_path, rows):
    documents(spark, rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty() == (not rows)


def test_retains_most_of_sample_corpus_without_duplicates(spark, sample_book):
    docs = read_table(spark, sample_book)
    retained_docs = docs.join(
        corpus_pipeline.run(spark, sample_book), "doc_id", "left_semi"
    )
    assert (
        0.7 * docs.count()
        < retained_docs.count()
        == retained_docs.select("text").distinct().count()
    )
