"""Account uids: customers and merchants share one namespace as 'c_<id>' and 'm_<id>'."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, substr, when

from duebook.functions import ColumnLike, to_column

CUSTOMER = "customer"
MERCHANT = "merchant"


def customer_uid(customer_id: ColumnLike = "customer_id") -> Column:
    """Build the account uid for a customer id."""
    return concat(lit("c_"), to_column(customer_id).cast("string"))


def merchant_uid(merchant_id: ColumnLike = "merchant_id") -> Column:
    """Build the account uid for a merchant id."""
    return concat(lit("m_"), to_column(merchant_id).cast("string"))


def node_uid() -> Column:
    """Build the account uid from `node_type` and `node_id`; null for an unknown type."""
    node_type = col("node_type")
    return coalesce(
        when(node_type == CUSTOMER, customer_uid("node_id")),
        when(node_type == MERCHANT, merchant_uid("node_id")),
    )


def is_customer(uid: ColumnLike = "account") -> Column:
    """Check whether the uid identifies a customer."""
    return to_column(uid).startswith("c_")


def account_type(uid: ColumnLike = "account") -> Column:
    """Return the uid's account type: 'customer' or 'merchant'."""
    return when(is_customer(uid), CUSTOMER).otherwise(MERCHANT)


def account_id(uid: ColumnLike = "account") -> Column:
    """Extract the customer_id or merchant_id from the uid."""
    return substr(to_column(uid), lit(3)).cast("long")


def node_columns(uid: ColumnLike = "account") -> list[Column]:
    """Split the uid into the `node_type` and `node_id` columns used by published tables."""
    return [account_type(uid).alias("node_type"), account_id(uid).alias("node_id")]
