"""Redact PII based on term disclosure risk (Sanchez and Batet, 2016), using Spark functions.

Regexes detect the protected entities: emails, IP addresses, card and phone numbers. Masking them is
not enough if a nearby term, such as a name, still identifies one. The disclosure risk of each
entity-term pair is therefore estimated from corpus statistics:

    disclosure = PMI(entity, term) / IC(entity) = log(P(entity | term) / P(entity)) / -log P(entity)

The score is 1 for a term that only occurs near the entity. A term that reaches the threshold is
generalised to its stem in every text, or removed if the stem also reaches the threshold.

Co-occurrence is limited to a context window, so the number of pairs scales only with the number of
mentions. Intermediate tables hold hashes and counts, never raw entities or terms.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    forall,
    get,
    inline,
    isnotnull,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from duebook.functions.spans import (
    search_sorted,
    let,
    matches,
    merge_spans,
    replace_spans,
)
from duebook.llm.corpus import unique_column_name, clean_text
from duebook.operators.joins import ReusableJoinSide, lookup
from duebook.sources.scratch import materialize

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"


@dataclass(frozen=True)
class DisclosureRules:
    """Settings for detecting and generalising terms that identify an entity.

    An entity's context in a document is the set of terms within `reach` terms of its mentions.
    Documents with the same context are duplicate evidence and count once. A term is identifying if
    it appears in at least `min_contexts` of an entity's contexts and its disclosure score is at
    least `threshold`. Its stem is its first `stem_chars` characters.
    """

    threshold: float = 0.95
    reach: int = 10
    min_contexts: int = 1
    stem_chars: int = 3


def _strip_separators(value: Column) -> Column:
    return translate(value, " ().+-", "")


def _is_ip_address(value: Column) -> Column:
    def is_valid_octet(octet: Column) -> Column:
        return coalesce(octet.try_cast("int") <= 255, lit(False))

    return forall(split(value, r"\."), is_valid_octet)


def _is_card(value: Column) -> Column:
    def luhn_sum(reversed_digits: Column) -> Column:
        def add_digit(acc: Column, pos: Column) -> Column:
            weighted = substr(reversed_digits, pos, lit(1)).cast("int") * (2 - pos % 2)
            return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

        return aggregate(sequence(lit(1), length(reversed_digits)), lit(0), add_digit)

    def is_valid_number(reversed_digits: Column) -> Column:
        has_valid_length = length(reversed_digits).between(13, 19)
        return when(has_valid_length, luhn_sum(reversed_digits) % 10 == 0).otherwise(
            False
        )

    return let(reverse(_strip_separators(value)), then=is_valid_number)


def _is_phone(value: Column) -> Column:
    return length(_strip_separators(value)).between(9, 15)


class _EntityKind(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]
    normalised: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
ENTITY_KINDS = {
    "email": _EntityKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lower,
    ),
    "ip": _EntityKind(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address, lower
    ),
    "card": _EntityKind(r"[0-9](?:[\x20-]?+[0-9])++", _is_card, _strip_separators),
    "phone": _EntityKind(r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, _strip_separators),
}


def _annotate_span(match: Column, kind: str, replacement: Column) -> Column:
    return match.withField("kind", lit(kind)).withField("replacement", replacement)


def _entity_spans(text: Column) -> Column:
    """Return valid entity matches with their normalised `value`, ordered by kind and then start."""

    def find_spans(name: str, kind: _EntityKind) -> Column:
        def annotate_match(match: Column) -> Column:
            normalised = match.withField("value", kind.normalised(match["value"]))
            return _annotate_span(normalised, name, lit(f"[{name.upper()}]"))

        spans = transform(matches(text, kind.pattern, kind.is_valid), annotate_match)
        return (
            when(text.contains("@"), spans).otherwise(array())
            if name == "email"
            else spans
        )

    return concat(*(find_spans(name, kind) for name, kind in ENTITY_KINDS.items()))


def _term_spans(text: Column) -> Column:
    return matches(text, f"[{_TERM_CHARACTERS}]+")


def _distinct_terms(text: Column) -> Column:
    """Return the distinct lowercase values of `_term_spans` without computing their offsets."""
    normalised = regexp_replace(text, f"[^{_TERM_CHARACTERS} ]+", " ")
    return array_distinct(split(lower(normalised), " "))


def _stem(term: Column, rules: DisclosureRules) -> Column:
    return concat(substring(term, 1, rules.stem_chars), lit("*"))


def _extract_mentions(text: Column, rules: DisclosureRules) -> Column:
    """Return the `entity` hash and hashed context `terms` for each entity mention in the text."""

    def hash_term(term: Column) -> Column:
        stem = _stem(term, rules)
        return struct(xxhash64(term).alias("term"), xxhash64(stem).alias("stem"))

    def build_mentions(
        entities: Column, words: Column, starts: Column, ends: Column
    ) -> Column:
        def to_mention(span: Column) -> Column:
            start = search_sorted(ends, span["start"]) - rules.reach
            stop = search_sorted(starts, span["end"] - 1) + rules.reach
            indices = F.filter(sequence(start, stop), lambda i: i < stop)
            context = array_compact(transform(indices, lambda i: lower(get(words, i))))
            entity = xxhash64(span["kind"], span["value"])
            return struct(
                entity.alias("entity"), transform(context, hash_term).alias("terms")
            )

        return transform(entities, to_mention)

    def attach_contexts(entities: Column) -> Column:
        def bind_term_fields(terms: Column) -> Column:
            return let(
                entities,
                terms["value"],
                terms["start"],
                terms["end"],
                then=build_mentions,
            )

        return when(size(entities) > 0, let(_term_spans(text), then=bind_term_fields))

    return let(_entity_spans(text), then=attach_contexts)


def _build_entity_contexts(docs: DataFrame, rules: DisclosureRules) -> DataFrame:
    """Materialize the context `terms` and `documents` count per `text_hash` and `entity`."""
    mentions = let(clean_text(), then=lambda text: _extract_mentions(text, rules))
    return materialize(
        docs.select(xxhash64(clean_text()).alias("text_hash"), "text")
        .select("text_hash", posexplode(mentions).alias("number", "mention"))
        .groupBy("text_hash", "number", "mention")
        .count()
        .groupBy("text_hash", col("mention.entity").alias("entity"))
        .agg(
            F.max("count").alias("documents"),
            flatten(collect_list("mention.terms")).alias("terms"),
        )
    )


def _document_frequencies(
    docs: DataFrame, candidates: DataFrame, rules: DisclosureRules
) -> DataFrame:
    """Compute the document frequency (`holders`) of each term or stem `form` in `candidates`.

    The result may also include forms that are not in `candidates`.
    """

    def with_stems(terms: Column) -> Column:
        stems = transform(terms, lambda term: _stem(term, rules))
        return concat(terms, array_distinct(stems))

    forms = docs.select(
        explode(let(_distinct_terms(clean_text()), then=with_stems)).alias("form")
    )
    hashed = forms.select(xxhash64("form").alias("form"))
    prefiltered = ReusableJoinSide(candidates.select("form").distinct()).sift(
        hashed, "form"
    )
    return prefiltered.groupBy("form").agg(count("*").alias("holders"))


def _find_identifying_terms(
    docs: DataFrame, entity_contexts: DataFrame, rules: DisclosureRules
) -> DataFrame:
    """Return the hash of each identifying `term` with a `has_safe_stem` flag."""
    forms = sort_array(array_union("terms.term", "terms.stem")).alias("forms")
    contexts = entity_contexts.groupBy("entity", forms).agg(
        (F.sum("documents") - 1).alias("repeats")
    )
    entity_stats = contexts.groupBy("entity").agg(
        count("*").alias("contexts"), F.sum("repeats").alias("repeated_contexts")
    )
    cooccurrences = materialize(
        contexts.select("entity", "repeats", explode("forms").alias("form"))
        .groupBy("entity", "form")
        .agg(count("*").alias("together"), F.sum("repeats").alias("repeats"))
        .filter(col("together") >= rules.min_contexts)
    )
    pair_counts = lookup(
        cooccurrences, _document_frequencies(docs, cooccurrences, rules), "form"
    )
    prior = col("contexts") / (docs.count() - col("repeated_contexts"))
    posterior = try_divide("together", col("holders") - col("repeats"))
    disclosure = F.round(1 - try_divide(log(posterior), log(prior)), 12)
    stats = lookup(pair_counts, entity_stats, "entity")
    identifying = materialize(
        stats.filter(disclosure >= rules.threshold).select("form").distinct()
    )

    terms = (
        entity_contexts.select(inline("terms"))
        .distinct()
        .join(identifying.toDF("term"), "term")
    )
    unsafe_stems = identifying.select(
        col("form").alias("stem"), lit(False).alias("has_safe_stem")
    )
    return lookup(terms, unsafe_stems, "stem", "left").fillna(True).drop("stem")


def _find_texts_to_redact(docs: DataFrame, rules: DisclosureRules) -> ReusableJoinSide:
    """Return each `text_hash` needing redaction, with its identifying `terms` sorted ascending."""
    entity_contexts = _build_entity_contexts(docs, rules)
    identifying_terms = ReusableJoinSide(
        _find_identifying_terms(docs, entity_contexts, rules)
    )
    doc_terms = (
        docs.select(xxhash64(clean_text()).alias("text_hash"), "text")
        .select("text_hash", explode(_distinct_terms(clean_text())).alias("term"))
        .withColumn("term", xxhash64("term"))
    )
    matched_terms = lookup(
        identifying_terms.sift(doc_terms, "term"), identifying_terms.rows, "term"
    )
    term = when(col("term").isNotNull(), struct("term", "has_safe_stem"))
    return ReusableJoinSide(
        matched_terms.unionByName(
            entity_contexts.select("text_hash"), allowMissingColumns=True
        )
        .groupBy("text_hash")
        .agg(sort_array(collect_set(term)).alias("terms"))
    )


def _all_spans(
    text: Column, identifying_terms: Column, rules: DisclosureRules
) -> Column:
    """Return entity spans, followed by the spans of `identifying_terms` that they do not cover."""

    def add_term_spans(
        entities: Column, merged: Column, ends: Column, hashes: Column
    ) -> Column:
        def to_redaction_span(match: Column) -> Column:
            def annotate_term(term_hash: Column) -> Column:
                term_entry = get(
                    identifying_terms, search_sorted(hashes, term_hash) - 1
                )
                entity_span = get(merged, search_sorted(ends, match["end"] - 1))
                is_uncovered = coalesce(
                    entity_span["start"] > match["start"], lit(True)
                )
                use_stem = term_entry["has_safe_stem"] & (
                    length(match["value"]) > rules.stem_chars
                )
                replacement = when(use_stem, _stem(match["value"], rules)).otherwise(
                    REDACTION_PLACEHOLDER
                )
                should_redact = (term_entry["term"] == term_hash) & is_uncovered
                return when(
                    should_redact, _annotate_span(match, TERM_KIND, replacement)
                )

            return let(xxhash64(lower(match["value"])), then=annotate_term)

        spans = concat(
            entities, array_compact(transform(_term_spans(text), to_redaction_span))
        )
        return transform(spans, lambda span: span.dropFields("value"))

    def build_spans(entities: Column) -> Column:
        def bind_lookup_arrays(merged: Column) -> Column:
            return let(
                entities,
                merged,
                merged["end"],
                identifying_terms["term"],
                then=add_term_spans,
            )

        return let(merge_spans(entities), then=bind_lookup_arrays)

    return let(_entity_spans(text), then=build_spans)


def _with_spans(docs: DataFrame, spans_col: str, rules: DisclosureRules) -> DataFrame:
    """Add redaction spans as `spans_col`. Only texts with findings are shuffled to compute them."""
    join_key = unique_column_name(docs, "digest")
    digest = unhex(sha2(clean_text(), 256))
    findings = _find_texts_to_redact(docs, rules)
    texts = docs.select(xxhash64(clean_text()).alias("text_hash"), "text")
    # A findings row can be as large as its text, so broadcasting is unsafe at any row count.
    candidates = (
        findings.sift(texts, "text_hash").withColumn("text", clean_text()).distinct()
    )
    matched = candidates.join(findings.rows.hint("merge"), "text_hash")
    spans = let(col("text"), col("terms"), then=lambda *cols: _all_spans(*cols, rules))
    spans_by_text = materialize(
        matched.select(digest.alias(join_key), spans.alias(spans_col))
    )
    joined = lookup(
        docs.withColumn(join_key, digest), spans_by_text.hint("merge"), join_key, "left"
    )
    return joined.withColumn(spans_col, coalesce(spans_col, array())).drop(join_key)


def find_personal_data(
    docs: DataFrame, rules: DisclosureRules = DisclosureRules()
) -> DataFrame:
    """Detect personal data and return `doc_id` and `spans` for each row.

    Each span has `start`, `end` (exclusive), `kind` and `replacement`, with offsets in code points.
    Spans are ordered by kind (`ENTITY_KINDS` order, then terms) and then by start. Each kind is
    matched independently, so kinds can overlap. Matches that fail validation are dropped. Terms are
    runs of letters and digits, compared in lowercase.

    Null or empty text has no spans, and empty input returns no rows. Each row is a separate
    document regardless of its id, and identical texts get identical spans. No term can disclose an
    entity that appears in every document. Other columns are ignored.
    """
    return _with_spans(docs.select("doc_id", "text"), "spans", rules).select(
        "doc_id", "spans"
    )


def redact_personal_data(
    docs: DataFrame, rules: DisclosureRules = DisclosureRules()
) -> DataFrame:
    """Redact the spans from `find_personal_data` in `text`, preserving all rows and columns.

    Overlapping or adjacent spans are merged and use the first replacement. Null text stays null.
    """
    spans_col = unique_column_name(docs, "spans")
    redacted = let(
        merge_spans(col(spans_col)),
        then=lambda spans: replace_spans(clean_text(), spans),
    )
    text = when(size(spans_col) > 0, redacted).otherwise(col("text"))
    return _with_spans(docs, spans_col, rules).withColumn("text", text).drop(spans_col)
