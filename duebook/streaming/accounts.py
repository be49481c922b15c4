"""Customer streaming jobs on the change feed. Raw values are hashed before anything is stored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, when

from duebook.functions.masking import salted_hash
from duebook.operators.governance.changes import extract_table_changes
from duebook.operators.governance.privacy import mask
from duebook.operators.identity.holdings import MERCHANT_COLUMNS
from duebook.operators.joins import FanOutJoin, ReusableJoinSide, GroupSalt, lookup
from duebook.sources.book import InputTables
from duebook.sources.incremental import AppendOnlyLog, KeyedTable, build_change_columns
from duebook.sources.layout import build_pushdown_filter
from duebook.sources.literals import create_empty_df
from duebook.sources.scratch import materialize
from duebook.sources.stored import OutputStore
from duebook.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerConfig,
    consume_stream,
    read_feed,
)

_WATCHED_KINDS = ("email", "tax_id", "card")
_IDENTIFIER = ["id_hash", "id_type"]
_ALERT_KEY = ["customer_id", "merchant_id", "id_type"]


def masked_customers_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Keep a masked copy of the customers table in sync with the change feed.

    Rows are masked on read, so neither the table nor the streaming checkpoint contains raw
    values. Returns the table `current_masked_customers`.
    """
    inputs = InputTables(spark, data_dir)
    output = OutputStore(spark, output_dir)
    table = KeyedTable(output, "current_masked_customers", ["customer_id"])
    table.start_from(mask(inputs.customers))
    changes = mask(
        extract_table_changes(read_feed(inputs, "change_feed", pace), "customers")
    )
    consume_stream(
        changes, lambda batch, _: table.merge(batch), output, "masked_customers", pace
    )
    return table.read()


def _extract_customer_identifiers(feed: DataFrame) -> DataFrame:
    """Return one row per hashed customer email, tax ID or card in each insert or update."""
    target, customer, instrument = map(
        col, ["target_table", "customer_row", "instrument_row"]
    )
    is_card = (target == "payment_instruments") & (instrument.instrument_type == "card")
    identifier_columns = [
        when(target == "customers", customer.email).alias("email"),
        when(target == "customers", customer.tax_id).alias("tax_id"),
        when(is_card, instrument.card_fingerprint).alias("card"),
    ]
    return (
        feed.filter(
            col("operation").isin("INSERT", "UPDATE") & col("customer_id").isNotNull()
        )
        .unpivot(
            ["change_id", "changed_at", "customer_id"],
            identifier_columns,
            "id_type",
            "value",
        )
        .filter(col("value") != "")
        .withColumns(
            {
                "id_hash": salted_hash("value"),
                "log_date": col("changed_at").cast("date"),
            }
        )
        .drop("value")
    )


def _extract_merchant_identifiers(merchants: DataFrame) -> DataFrame:
    hashes = [
        salted_hash(MERCHANT_COLUMNS[id_type]).alias(id_type)
        for id_type in _WATCHED_KINDS
    ]
    return merchants.unpivot("merchant_id", hashes, "id_type", "id_hash").dropna()


def _build_link_alerts(writes: DataFrame, merchant_identifiers: DataFrame) -> DataFrame:
    """Aggregate deduplicated writes per customer and identifier, then join to matching merchants."""
    links = writes.groupBy("customer_id", *_IDENTIFIER).agg(
        F.min("changed_at").alias("first_seen_at"), count("*").alias("write_count")
    )
    # A placeholder value can be a hot key for both customers and merchants, so salt both sides.
    salt = GroupSalt(materialize(links), _IDENTIFIER, "customer_id", "lane")
    merchant_join = FanOutJoin(
        salt.repeat(merchant_identifiers), [*_IDENTIFIER, "lane"], "merchant_id"
    )
    return merchant_join.join(salt.salted).select(
        *_ALERT_KEY, "first_seen_at", "write_count"
    )


def _merge_alert_counts(stored_alerts: DataFrame, batch_alerts: DataFrame) -> DataFrame:
    """Add the stored write counts to `batch_alerts`, keeping the earliest `first_seen_at`."""
    previous = stored_alerts.select(
        *_ALERT_KEY, struct("first_seen_at", "write_count").alias("earlier")
    )
    return batch_alerts.join(previous, _ALERT_KEY, "left").select(
        *_ALERT_KEY,
        least("first_seen_at", "earlier.first_seen_at").alias("first_seen_at"),
        (col("write_count") + coalesce("earlier.write_count", lit(0))).alias(
            "write_count"
        ),
    )


def merchant_link_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Alert when a customer's email, tax ID or card in the change feed matches a merchant's.

    Nightly clustering would detect the link only after the first orders. Returns one row per
    customer, merchant and identifier type, with the first-seen time and the number of matching
    writes. Alerts are retained even if the link is later removed.
    """
    inputs = InputTables(spark, data_dir)
    output = OutputStore(spark, output_dir)
    merchant_identifiers = materialize(_extract_merchant_identifiers(inputs.merchants))
    watchlist = ReusableJoinSide(merchant_identifiers.select(_IDENTIFIER).distinct())
    customer_identifiers = _extract_customer_identifiers(
        read_feed(inputs, "change_feed", pace)
    )
    match_log = AppendOnlyLog(output, "merchant_link_writes", ["change_id", "id_type"])
    alerts = KeyedTable(output, "merchant_link_alerts", _ALERT_KEY)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Deduplicate before the join: duplicate writes compress too well to be detected as skew.
        candidates = watchlist.prefilter(batch, "id_hash").distinct()
        matches = materialize(
            lookup(candidates, watchlist.rows, _IDENTIFIER, "left_semi")
        )
        new_matches = materialize(match_log.missing(matches))
        batch_alerts = _build_link_alerts(new_matches, merchant_identifiers)
        if alerts.exists():
            key_filter = build_pushdown_filter(new_matches, "customer_id")
            batch_alerts = _merge_alert_counts(
                alerts.read(lambda df: df.filter(key_filter)), batch_alerts
            )
        # Merge alerts first: a replayed batch is then skipped as not newer, however much was logged.
        alerts.merge(batch_alerts.select("*", *build_change_columns(lit(batch_id))))
        match_log.append(new_matches)

    consume_stream(
        customer_identifiers, process_batch, output, "merchant_link_alerts", pace
    )
    if not alerts.exists():
        return _build_link_alerts(
            create_empty_df(spark, customer_identifiers.schema), merchant_identifiers
        )
    return alerts.read()
