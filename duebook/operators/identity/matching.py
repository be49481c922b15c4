"""Probabilistic record linkage for accounts (Fellegi and Sunter, 1969), fitted without labels.

Agreement weights are frequency-adjusted, so rarer values count for more. The m-probabilities (how
often two accounts of the same party agree on each attribute) are estimated by
expectation-maximisation.

Every pair that shares an identifier is scored without enumerating pairs. A blocking group is a
combination of values, at most one per attribute, together with all accounts that hold it. Additional
agreement never lowers a score, so a pair's score equals that of the best group containing both.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    log2,
    lower,
    max_by,
    struct,
    when,
)

from duebook.functions.accounts import customer_uid, merchant_uid
from duebook.functions.numbers import total
from duebook.operators.identity.graph import LinkGraph, digest, set_hash
from duebook.operators.identity.holdings import (
    LINKING_ID_TYPES,
    WEAK_ID_TYPES,
    get_account_uids,
    extract_claims,
    normalize_identifiers,
)
from duebook.operators.joins import lookup
from duebook.sources.book import AccountTables
from duebook.sources.literals import create_literal_df
from duebook.sources.scratch import materialize

ATTRIBUTES = LINKING_ID_TYPES + WEAK_ID_TYPES

_INSTRUMENT_ATTRIBUTES = ("card", "bank")
_ACCOUNT_ATTRIBUTES = [
    name for name in ATTRIBUTES if name not in _INSTRUMENT_ATTRIBUTES
]

_MAX_ITERATIONS = 500
_TOLERANCE = 0.005


@dataclass(frozen=True)
class MatchModel:
    """Per-attribute agreement rates for same-party pairs (m) and random pairs (u)."""

    accounts: int
    matches: float
    same_party: dict[str, float]
    by_chance: dict[str, float]
    converged: bool = False

    def disagreement_bits(self, attribute: str) -> float:
        """Return the attribute's disagreement weight in bits, capped at zero."""
        likelihood_ratio = (1 - self.same_party[attribute]) / (
            1 - self.by_chance[attribute]
        )
        return min(0.0, math.log2(likelihood_ratio))

    def weight(self) -> Column:
        """Return a pair's match weight in bits.

        Each attribute column must contain the holder count of the value the pair agrees on.
        """
        terms = []
        for attribute in ATTRIBUTES:
            likelihood_ratio = (
                self.same_party[attribute] * (self.accounts - 1) / (col(attribute) - 1)
            )
            terms.append(
                greatest(log2(likelihood_ratio), lit(self.disagreement_bits(attribute)))
            )
        return sum(terms)

    def probability(self, weight: Column) -> Column:
        """Convert a match weight to the probability that both accounts belong to the same party."""
        all_pairs = self.accounts * (self.accounts - 1) / 2
        odds_against = max(all_pairs - self.matches, 1.0) / self.matches
        return 1 / (1 + odds_against * F.pow(2.0, -weight))

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return each attribute's agreement rates and its weights for a value of typical frequency."""
        rates = [
            (name, self.same_party[name], self.by_chance[name]) for name in ATTRIBUTES
        ]
        rows = [
            (
                name,
                m_prob,
                u_prob,
                math.log2(m_prob / u_prob),
                self.disagreement_bits(name),
            )
            for name, m_prob, u_prob in rates
        ]
        schema = (
            "attribute string, same_party_rate double, chance_rate double, "
            "agreement_bits double, disagreement_bits double"
        )
        return create_literal_df(spark, rows, schema).withColumn(
            "converged", lit(self.converged)
        )


def _deduplicate_by_holder_set(instruments: DataFrame) -> DataFrame:
    """Keep one card and one bank account per distinct holder set; the rest add no evidence."""
    holder_sets = instruments.groupBy("id_type", "value").agg(
        set_hash("account").alias("members")
    )
    representatives = holder_sets.groupBy("id_type", "members").agg(
        F.min("value").alias("value")
    )
    return materialize(lookup(instruments, representatives, "value", "left_semi"))


def _build_card_bank_pairs(cards: DataFrame, banks: DataFrame) -> DataFrame:
    """Return the (`card`, `bank`) pairs that each `account` may share with another account.

    For each card, the holder with the most bank accounts is only checked against the other holders'
    pairs. This avoids a cross product for a single account with many cards and bank accounts.
    """
    holders = lookup(cards, banks.groupBy("account").count(), "account")
    most_banks = F.max(struct("count", "account"))
    top_holders = holders.groupBy("card").agg(most_banks.account.alias("widest"))
    other_holders = lookup(holders, top_holders, "card").filter(
        col("account") != col("widest")
    )
    other_pairs = materialize(other_holders.join(banks, "account"))
    candidate_pairs = other_pairs.select(
        col("widest").alias("account"), "card", "bank"
    ).distinct()
    top_holder_pairs = candidate_pairs.join(banks, ["account", "bank"], "left_semi")
    return top_holder_pairs.unionByName(other_pairs.select(top_holder_pairs.columns))


def _build_blocking_groups(graph: LinkGraph) -> DataFrame:
    """Return one row per `account` and `combination` of shared values with a linking identifier.

    Each attribute column contains the value's holder count, or null if the combination omits it.
    """
    id_type = col("id_type")
    value = struct("identifier", "holders").alias("value")
    linked_accounts = (
        graph.holdings.filter(id_type.isin(*LINKING_ID_TYPES))
        .select("account")
        .distinct()
    )
    holdings = lookup(graph.holdings, linked_accounts, "account", "left_semi").select(
        "account", id_type, value
    )
    instruments = _deduplicate_by_holder_set(
        holdings.filter(id_type.isin(*_INSTRUMENT_ATTRIBUTES))
    )
    cards, banks = (
        instruments.filter(id_type == name).select("account", col("value").alias(name))
        for name in _INSTRUMENT_ATTRIBUTES
    )
    profiles = holdings.groupBy("account").agg(
        *(
            F.max(when(id_type == name, col("value"))).alias(name)
            for name in _ACCOUNT_ATTRIBUTES
        )
    )
    combinations = _build_card_bank_pairs(cards, banks)
    for partial_combinations in (cards, banks, linked_accounts):
        combinations = combinations.unionByName(
            partial_combinations, allowMissingColumns=True
        )
    combinations = lookup(combinations, profiles, "account")
    for name in _ACCOUNT_ATTRIBUTES:
        value_and_null = array_distinct(array(name, lit(None)))
        combinations = combinations.withColumn(name, explode(value_and_null))
    identifiers = [coalesce(col(name).identifier, lit(b"")) for name in ATTRIBUTES]
    return combinations.filter(coalesce(*LINKING_ID_TYPES).isNotNull()).select(
        "account",
        digest(*identifiers).alias("combination"),
        *(col(name).holders.alias(name) for name in ATTRIBUTES),
    )


def _count_agreement_patterns(groups: DataFrame) -> DataFrame:
    """Count the `pairs` with each exact agreement pattern of attributes and holder counts.

    Pairs in a group agree on at least that group's values; inclusion-exclusion subtracts those that
    agree on more. A pair sharing two cards with different holder sets is counted once per card.
    """
    size = col("members.size")
    counts = groups.groupBy(*ATTRIBUTES).agg(
        F.sum(size * ((size - 1) / 2)).alias("pairs")
    )
    for name in ATTRIBUTES:
        signs = when(col(name).isNull(), lit([1])).otherwise(lit([1, -1]))
        counts = counts.withColumn("sign", explode(signs)).withColumns(
            {
                name: when(col("sign") > 0, col(name)),
                "pairs": col("pairs") * col("sign"),
            }
        )
    exact_counts = counts.groupBy(*ATTRIBUTES).agg(F.sum("pairs").alias("pairs"))
    return exact_counts.filter(
        coalesce(*LINKING_ID_TYPES).isNotNull() & (col("pairs") > 0)
    )


def _estimate_chance_agreement(graph: LinkGraph, num_accounts: int) -> dict[str, float]:
    """Estimate u-probabilities: the smoothed fraction of all pairs that agree on each attribute."""
    num_other_holders = (col("holders") - 1).cast("double")
    agreement_counts = graph.holdings.agg(
        *(
            total(num_other_holders, col("id_type") == name).alias(name)
            for name in ATTRIBUTES
        )
    ).first()
    num_pairs = num_accounts * (num_accounts - 1)
    return {
        name: min((agreement_counts[name] + 1) / (num_pairs + 2), 0.999)
        for name in ATTRIBUTES
    }


def _fit_match_model(patterns: DataFrame, model: MatchModel) -> MatchModel:
    agg_exprs = [total("chance").alias("matches")]
    for name in ATTRIBUTES:
        # To avoid selection bias, use only pairs that would be candidates without this attribute.
        is_candidate = coalesce(
            *(other for other in LINKING_ID_TYPES if other != name)
        ).isNotNull()
        agg_exprs.append(total("chance", is_candidate).alias(f"{name}_seen"))
        agg_exprs.append(
            total("chance", is_candidate & col(name).isNotNull()).alias(name)
        )
    for _ in range(_MAX_ITERATIONS):
        expected_matches = col("pairs") * model.probability(model.weight())
        totals = patterns.withColumn("chance", expected_matches).agg(*agg_exprs).first()
        rates = {
            name: (totals[name] + 1) / (totals[f"{name}_seen"] + 2)
            for name in ATTRIBUTES
        }
        matches = max(totals["matches"], 1.0)
        deltas = [abs(rates[name] - model.same_party[name]) for name in ATTRIBUTES]
        converged = max(*deltas, abs(matches / model.matches - 1)) < _TOLERANCE
        model = replace(model, matches=matches, same_party=rates, converged=converged)
        if converged:
            break
    return model


def match_accounts(accounts: AccountTables) -> tuple[DataFrame, MatchModel]:
    """Return the scored match groups for each `node_uid`, along with the fitted model.

    Groups with identical members are deduplicated, keeping the highest-scoring one.
    """
    graph = LinkGraph.of_claims(
        normalize_identifiers(extract_claims(accounts, WEAK_ID_TYPES)), accounts
    )
    num_accounts = get_account_uids(accounts).count()
    memberships = materialize(_build_blocking_groups(graph))
    groups = memberships.groupBy("combination", *ATTRIBUTES).agg(
        set_hash("account").alias("members")
    )
    groups = materialize(groups.filter(col("members.size") > 1))
    initial_model = MatchModel(
        accounts=num_accounts,
        matches=max(memberships.select("account").distinct().count() / 4, 1.0),
        same_party=dict.fromkeys(ATTRIBUTES, 0.5),
        by_chance=_estimate_chance_agreement(graph, num_accounts),
    )
    model = _fit_match_model(
        materialize(_count_agreement_patterns(groups)), initial_model
    )

    agrees_on = concat_ws(
        ",", *(when(col(name).isNotNull(), name) for name in ATTRIBUTES)
    )
    scored_groups = groups.withColumns(
        {"agrees_on": agrees_on, "match_weight": model.weight()}
    )
    best_groups = (
        scored_groups.groupBy("members")
        .agg(_best_match("combination"))
        .select("members.size", "best.*")
    )
    members = lookup(memberships, best_groups, "combination").select(
        lower(F.hex("combination")).alias("match_group"),
        col("account").alias("node_uid"),
        col("size").alias("group_size"),
        "agrees_on",
        "match_weight",
        model.probability(col("match_weight")).alias("match_probability"),
    )
    return members, model


def _best_match(payload_col: str) -> Column:
    """Build an aggregate that picks the highest match weight, breaking ties by longest `agrees_on`."""
    score = struct("match_weight", length("agrees_on"), "agrees_on", payload_col)
    return F.max(score).alias("best")


def score_pairs(groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add match scores to each (`left_uid`, `right_uid`) pair; null if they share no identifier."""
    pair_keys = ["left_uid", "right_uid"]
    right_members = groups.select("match_group", col("node_uid").alias("right_uid"))
    scores = (
        pairs.select(pair_keys)
        .distinct()
        .join(groups.withColumnRenamed("node_uid", "left_uid"), "left_uid")
        .join(right_members, right_members.columns, "left_semi")
        .groupBy(pair_keys)
        .agg(_best_match("match_probability"))
        .select(
            *pair_keys, "best.agrees_on", "best.match_weight", "best.match_probability"
        )
    )
    return lookup(pairs, scores, pair_keys, "left")


def build_calibration_report(
    groups: DataFrame, checks: DataFrame, accounts: AccountTables
) -> DataFrame:
    """Compare match probabilities with investigation outcomes, grouped by agreement pattern.

    Uses the latest outcome for each pair of known accounts.
    """
    uid, other_uid = (
        coalesce(
            customer_uid(f"{prefix}customer_id"), merchant_uid(f"{prefix}merchant_id")
        )
        for prefix in ("", "other_")
    )
    latest_outcomes = (
        checks.filter(uid != other_uid)
        .groupBy(
            least(uid, other_uid).alias("left_uid"),
            greatest(uid, other_uid).alias("right_uid"),
        )
        .agg(max_by("outcome", struct("checked_at", "check_id")).alias("outcome"))
        .filter(col("outcome").isin("same_party", "different"))
    )
    for uid_col in ("left_uid", "right_uid"):
        latest_outcomes = lookup(
            latest_outcomes,
            get_account_uids(accounts).toDF(uid_col),
            uid_col,
            "left_semi",
        )
    scored_pairs = score_pairs(groups, materialize(latest_outcomes))
    return (
        scored_pairs.fillna({"agrees_on": "", "match_probability": 0.0})
        .groupBy("agrees_on")
        .agg(
            count("*").alias("checked_pairs"),
            count_if(col("outcome") == "same_party").alias("same_party_pairs"),
            avg("match_probability").alias("match_probability"),
        )
    )
