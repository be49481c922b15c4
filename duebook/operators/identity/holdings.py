"""Account-to-identifier mappings (holdings) extracted from the account tables."""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    log2,
    lower,
    octet_length,
    replace,
    shiftright,
    translate,
    trim,
    when,
)

from duebook.functions.accounts import customer_uid, merchant_uid, node_columns
from duebook.functions.masking import salted_hash
from duebook.functions.numbers import total
from duebook.operators.joins import lookup
from duebook.sources.book import AccountTables
from duebook.sources.literals import create_literal_df

# Identifier types that link accounts, and attributes too common to link them on their own.
LINKING_ID_TYPES = ("email", "tax_id", "card", "bank")
WEAK_ID_TYPES = ("dob", "region")

# Source column for each identifier type, per table.
CUSTOMER_COLUMNS = {
    "email": "email",
    "tax_id": "tax_id",
    "dob": "dob",
    "region": "region",
}
MERCHANT_COLUMNS = {
    "email": "owner_email",
    "tax_id": "owner_tax_id",
    "card": "business_card_fingerprint",
    "dob": "owner_dob",
    "region": "region",
}
INSTRUMENT_COLUMNS = {"card": "card_fingerprint", "bank": "bank_account_fingerprint"}


def get_account_uids(accounts: AccountTables) -> DataFrame:
    """Return the uid of every customer and merchant as `account`."""
    customers = accounts.customers.select(customer_uid().alias("account"))
    return customers.unionByName(
        accounts.merchants.select(merchant_uid().alias("account"))
    )


def _extract_account_claims(
    accounts: AccountTables, id_types: Sequence[str]
) -> DataFrame:
    def unpivot(df: DataFrame, uid: Column, columns: Mapping[str, str]) -> DataFrame:
        values = [
            col(name).alias(id_type)
            for id_type, name in columns.items()
            if id_type in id_types
        ]
        return df.unpivot([uid.alias("account")], values, "id_type", "id_value")

    customers = unpivot(accounts.customers, customer_uid(), CUSTOMER_COLUMNS)
    merchants = unpivot(accounts.merchants, merchant_uid(), MERCHANT_COLUMNS)
    return customers.unionByName(merchants).filter(col("id_value") != "")


def extract_instrument_claims(accounts: AccountTables, *extra_cols: str) -> DataFrame:
    """Extract identifier claims from payment instruments, passing through `extra_cols`."""
    id_type = col("instrument_type")
    fingerprint = coalesce(
        *(
            when(id_type == name, col(source))
            for name, source in INSTRUMENT_COLUMNS.items()
        )
    )
    claims = accounts.payment_instruments.select(
        customer_uid(), id_type, fingerprint, *extra_cols
    )
    return claims.toDF("account", "id_type", "id_value", *extra_cols).filter(
        col("id_value") != ""
    )


def extract_claims(
    accounts: AccountTables, extra_id_types: Sequence[str] = ()
) -> DataFrame:
    """Extract `account`, `id_type` and raw, non-empty `id_value` for linking and extra types.

    Each instrument contributes only the fingerprint matching its type. No shuffle is needed because
    duplicate instruments and those of unknown customers are not filtered out.
    """
    account_claims = _extract_account_claims(
        accounts, [*LINKING_ID_TYPES, *extra_id_types]
    )
    return account_claims.unionByName(extract_instrument_claims(accounts))


def filter_valid_claims(claims: DataFrame, accounts: AccountTables) -> DataFrame:
    """Drop the claims of unknown accounts and deduplicate the rest."""
    return lookup(claims, get_account_uids(accounts), "account", "left_semi").distinct()


def holdings(accounts: AccountTables, extra_id_types: Sequence[str] = ()) -> DataFrame:
    """Return the deduplicated identifier claims of all existing accounts."""
    account_claims = _extract_account_claims(
        accounts, [*LINKING_ID_TYPES, *extra_id_types]
    )
    return account_claims.unionByName(
        filter_valid_claims(extract_instrument_claims(accounts), accounts)
    )


def normalize_identifiers(claims: DataFrame) -> DataFrame:
    """Trim emails, strip spaces and hyphens from tax ids, and lowercase ASCII letters in both."""
    value = col("id_value")
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    lowered = when(octet_length(value) == length(value), lower(value)).otherwise(
        translate(value, string.ascii_uppercase, string.ascii_lowercase)
    )
    normalized = (
        when(col("id_type") == "email", trim(lowered))
        .when(col("id_type") == "tax_id", replace(replace(lowered, lit(" ")), lit("-")))
        .otherwise(value)
    )
    return claims.withColumn("id_value", normalized).filter(value != "")


def build_hashed_holdings(accounts: AccountTables) -> DataFrame:
    """Return `holdings` for storage, with each raw value replaced by its salted hash."""
    return holdings(accounts).select(
        col("account").alias("node_uid"),
        *node_columns(),
        "id_type",
        salted_hash("id_value").alias("id_hash"),
    )


def build_entropy_report(accounts: AccountTables) -> DataFrame:
    """Report value collision statistics and entropy in bits for each attribute."""
    histogram = (
        holdings(accounts, WEAK_ID_TYPES)
        .groupBy("id_type", "id_value")
        .agg(count("*").alias("holders"))
        .groupBy(col("id_type").alias("attribute"), "holders")
        .agg(count("*").alias("values"))
    )
    holders = col("holders")
    values = col("values")
    probability = holders / F.sum(holders * values).over(
        Window.partitionBy("attribute")
    )
    report = (
        histogram.withColumn("bits", probability * log2(1 / probability))
        .groupBy("attribute")
        .agg(
            F.sum(holders * values).alias("holdings"),
            F.sum(values).alias("distinct_values"),
            total(values, holders > 1).alias("shared_values"),
            F.max(holders).alias("max_holders"),
            F.sum(values * shiftright(holders * (holders - 1), 1)).alias(
                "colliding_pairs"
            ),
            F.sum(values * col("bits")).alias("entropy_bits"),
        )
    )
    id_type_rows = [(id_type,) for id_type in LINKING_ID_TYPES + WEAK_ID_TYPES]
    attributes = create_literal_df(
        report.sparkSession, id_type_rows, "attribute string"
    )
    return attributes.join(report, "attribute", "left").fillna(0)
