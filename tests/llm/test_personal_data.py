"""Test PII redaction against a reference implementation. All personal data here is synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
import regex

from duebook.llm import jobs
from duebook.llm.corpus import read_table
from duebook.llm.personal_data import (
    DisclosureRules,
    find_personal_data,
    redact_personal_data,
)
from tests.comparing import collect_job_plans
from tests.llm.samples import (
    sort_rows_null_safe,
    documents,
    make_edge_case_rows,
    generate_text,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def normalised(kind, value):
    """Return the normalised value of a regex match, or None if it fails validation."""
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return value if all(float(octet) <= 255 for octet in value.split(".")) else None
    if kind == "card":
        luhn_digits = "".join(
            str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits))
        )
        return (
            digits
            if 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
            else None
        )
    if kind == "phone":
        return digits if 9 <= len(digits) <= 15 else None
    return value.lower()


def find_entities(text):
    matches = [
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    return [
        (*m.span(), kind, value)
        for kind, m in matches
        if (value := normalised(kind, m[0]))
    ]


def find_terms(text):
    return [
        (*match.span(), match[0])
        for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", text)
    ]


def find_identifying_forms(texts, rules):
    def get_word_forms(terms):
        words = {term.lower() for _, _, term in terms}
        return frozenset(words | {word[: rules.stem_chars] + "*" for word in words})

    doc_freqs = Counter()
    contexts = defaultdict(Counter)
    for text in texts:
        terms, terms_by_entity = find_terms(text), defaultdict(list)
        doc_freqs.update(get_word_forms(terms))
        for start, end, *entity in find_entities(text):
            before = [term for term in terms if term[1] <= start][::-1]
            inside = [term for term in terms if term[1] > start and term[0] < end]
            after = [term for term in terms if term[0] >= end]
            terms_by_entity[tuple(entity)] += (
                before[: rules.reach] + inside + after[: rules.reach]
            )
        for entity, context_terms in terms_by_entity.items():
            contexts[entity][get_word_forms(context_terms)] += 1
    for context_counts in contexts.values():
        corpus_size = len(texts) - context_counts.total() + len(context_counts)
        self_information = math.log2(corpus_size / len(context_counts))
        for form in frozenset().union(*context_counts):
            cooccurrences = [
                count for context, count in context_counts.items() if form in context
            ]
            form_freq = doc_freqs[form] - sum(cooccurrences) + len(cooccurrences)
            pmi = math.log2(
                len(cooccurrences) * corpus_size / (len(context_counts) * form_freq)
            )
            if len(cooccurrences) >= rules.min_contexts and self_information:
                if round(pmi / self_information, 12) >= rules.threshold:
                    yield form


def expected_spans(rows, rules=DisclosureRules()):
    identifying_forms = set(
        find_identifying_forms([text or "" for _, text in rows], rules)
    )
    for doc_id, text in rows:
        entities = find_entities(text or "")
        spans = [
            (start, end, kind, f"[{kind.upper()}]") for start, end, kind, _ in entities
        ]
        covered_offsets = {
            offset for start, end, *_ in spans for offset in range(start, end)
        }
        for start, end, term in find_terms(text or ""):
            if term.lower() in identifying_forms and not covered_offsets.issuperset(
                range(start, end)
            ):
                stem = term[: rules.stem_chars] + "*"
                is_stem_safe = (
                    term.lower()[: rules.stem_chars] + "*" not in identifying_forms
                )
                keep_stem = is_stem_safe and len(term) > rules.stem_chars
                spans.append((start, end, "term", stem if keep_stem else "[REMOVED]"))
        yield doc_id, spans


def collect_spans(docs, rules=DisclosureRules()):
    return [
        (i, list(map(tuple, spans)))
        for i, spans in find_personal_data(docs, rules).collect()
    ]


def test_redacts_name_linked_to_email_even_where_email_is_absent(spark):
    texts = [
        "write to Quillon Marlowe at qm@post.example",
        "the mail of Quillon Marlowe is QM@post.example",
        "ask quillon marlowe: qm@post.example",
        "😀 Quillon Marlowe is at the market",
        *["ask to write the mail of the market, is it at the post, for example"] * 60,
        None,
    ]
    expected = [
        "write to [REMOVED] Mar* at [EMAIL]",
        "the mail of [REMOVED] Mar* is [EMAIL]",
        "ask [REMOVED] mar*: [EMAIL]",
        "😀 [REMOVED] Mar* is at the market",
        *texts[4:],
    ]
    redacted = redact_personal_data(
        documents(spark, list(enumerate(texts))), DisclosureRules(threshold=0.9)
    )
    assert sort_rows_null_safe(redacted) == sort_rows_null_safe(
        documents(spark, list(enumerate(expected)))
    )


def test_duplicate_documents_do_not_make_common_words_identifying(spark):
    texts = ["the garden of g@post.example"] * 300 + ["a garden"] * 3 + ["the of"] * 100
    actual = collect_spans(documents(spark, list(enumerate(texts))))
    assert {span[2] for _, spans in actual for span in spans} == {"email"}


def test_redaction_merges_overlapping_spans(spark):
    docs = documents(spark, [(1, "\ufeff+4222 2222 2222 2\ufeff, 1.2.3.4.")])
    ((_, spans),) = collect_spans(docs)
    assert [span[:3] for span in spans] == [
        (21, 28, "ip"),
        (2, 18, "card"),
        (1, 18, "phone"),
    ]
    assert redact_personal_data(docs).first().text == "\ufeff[PHONE]\ufeff, [IP]."


@pytest.mark.parametrize("rules", [DisclosureRules(), DisclosureRules(0.6, 2, 2, 2)])
def test_edge_cases_and_near_misses_match_reference(cluster_like, rules):
    fragments = [
        *[
            "a@b.c",
            "A@B.C",
            "a@b.c_d@e.f",
            "a@b",
            "@",
            ".@-.-",
            "é",
            "😀",
            "İ",
            "ΟΔΟΣ",
            "\n",
        ],
        *[
            "1.2.3.4",
            "001.2.3.0255",
            "256.1.1.1",
            "1.2.3",
            "99999999999.1.1.1",
            ".5",
            "7",
            "-",
        ],
        *[
            "4111 1111 1111 1111",
            "4111-1111-1111-1112",
            "4222222222222",
            "+1 (555) 010-0199",
        ],
        *["+12345678", "+", *[" "] * 12, *generate_text(7, 12).split()],
    ]
    rng = random.Random(0)
    random_rows = [
        (100 + n, "".join(rng.choices(fragments, k=rng.randint(1, 25))))
        for n in range(300)
    ]
    rows = [
        *make_edge_case_rows(3000),
        *random_rows,
        random_rows[0],
        (None, random_rows[1][1]),
    ]
    actual = collect_spans(documents(cluster_like, rows), rules)
    assert sort_rows_null_safe(actual) == sort_rows_null_safe(
        expected_spans(rows, rules)
    )
    assert {span[2] for _, spans in actual for span in spans} == {*PATTERNS, "term"}


def test_long_runs_and_many_entities_avoid_quadratic_time(spark):
    long_runs = (
        "a" * 300_000
        + " "
        + "1" * 300_000
        + " x "
        + "1 " * 100_000
        + "b@c"
        + ".d" * 100_000
    )
    contact_list = " ".join(f"name{i} n{i}@post.example" for i in range(5000))
    spans_by_id = dict(
        collect_spans(
            documents(spark, [(1, long_runs), (2, contact_list), (3, "x 1 b c d")])
        )
    )
    assert spans_by_id[1][0][:3] == (800_004, 1_000_007, "email")
    assert Counter(span[2] for span in spans_by_id[2]) == {"email": 5000, "term": 5000}


def test_empty_input_produces_no_spans(spark):
    assert collect_spans(documents(spark, [])) == []


def test_sample_corpus_matches_reference_without_python_workers(spark, sample_book):
    rows = read_table(spark, sample_book).select("doc_id", "text").collect()
    expected = []
    for doc_id, spans in expected_spans(rows):
        span_strings = [f"{kind}:{start}:{end}" for start, end, kind, _ in spans]
        counts = [sum(span[2] == kind for span in spans) for kind in PATTERNS]
        digest = hashlib.sha256(
            ",".join(span_strings[: sum(counts)]).encode()
        ).hexdigest()
        expected.append((doc_id, *counts, digest, ",".join(span_strings)))

    def run_and_verify():
        actual = jobs.personal_data_spans(spark, sample_book)
        assert sort_rows_null_safe(actual) == sort_rows_null_safe(expected) and any(
            "term" in row[-1] for row in expected
        )
        return actual

    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join(collect_job_plans(run_and_verify)),
    )
