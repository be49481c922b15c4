"""Identity clusters used by the risk reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
)

from duebook.functions.accounts import account_id, is_customer, merchant_uid, node_uid
from duebook.operators.identity.components import hop_labels
from duebook.operators.identity.graph import LinkGraph
from duebook.operators.joins import lookup
from duebook.rules import MAX_HOPS
from duebook.sources.scratch import materialize


class Clusters:
    """Cluster `labels` mapping `account` to `component_id`. Unlabeled accounts are singletons."""

    def __init__(self, labels: DataFrame):
        self.labels = labels

    @classmethod
    def of_graph(cls, graph: LinkGraph) -> "Clusters":
        """Compute and materialize the graph's cluster labels."""
        return cls(materialize(hop_labels(graph)))

    @classmethod
    def near(cls, graph: LinkGraph, uid: str) -> "Clusters":
        """Label the subgraph needed to resolve the account's cluster and any cluster with ID `uid`."""
        members = graph.small_component(uid, MAX_HOPS // 2)
        if members is not None:
            cluster = members.agg(collect_list("account").alias("all"))
            labels = cluster.select(explode("all"), array_min("all"))
            return cls(labels.toDF("account", "component_id"))
        # Expand by MAX_HOPS three times: to reach the label, then its members, then any competing
        # labels that could override it.
        return cls.of_graph(graph.around(uid, 3 * MAX_HOPS))

    @classmethod
    def of_table(cls, components: DataFrame) -> "Clusters":
        """Load clusters from a published table of `node_type`, `node_id` and `component_id`."""
        return cls(components.select(node_uid().alias("account"), "component_id"))

    @property
    def customers(self) -> DataFrame:
        """The `customer_id` and `component_id` of each labeled customer."""
        members = self.labels.filter(is_customer())
        return members.select(account_id().alias("customer_id"), "component_id")

    @property
    def merchants(self) -> DataFrame:
        """The `merchant_id` and `component_id` of each labeled merchant."""
        members = self.labels.filter(~is_customer())
        return members.select(account_id().alias("merchant_id"), "component_id")

    @property
    def composition(self) -> DataFrame:
        """Account (`cnt`), customer and merchant counts per cluster, excluding singletons."""
        counts = self.labels.groupBy("component_id").agg(
            count("*").alias("cnt"),
            count_if(is_customer()).alias("num_customers"),
            count_if(~is_customer()).alias("num_merchants"),
        )
        return counts.filter(col("cnt") > 1)

    @property
    def sizes(self) -> DataFrame:
        """The `component_id` and `cluster_size` of each cluster, excluding singletons."""
        return self.composition.select("component_id", col("cnt").alias("cluster_size"))

    def orders(self, plans: DataFrame, how: str = "inner") -> DataFrame:
        """Add each plan's customer `component_id` and flag whether the merchant is in that cluster.

        Use `how="left"` to keep the plans of unlinked customers.
        """
        labeled_plans = lookup(plans, self.customers, "customer_id", how)
        merchant_labels = self.merchants.withColumnRenamed(
            "component_id", "shop_component_id"
        )
        is_same_cluster = coalesce(
            col("component_id") == col("shop_component_id"), lit(False)
        )
        joined = lookup(labeled_plans, merchant_labels, "merchant_id", "left")
        return joined.withColumn("is_inside", is_same_cluster).drop("shop_component_id")

    def largest(self) -> "Clusters":
        """Return the cluster with the most accounts, breaking ties by lowest `component_id`."""
        return self._only(
            self.sizes.orderBy(desc("cluster_size"), "component_id").limit(1)
        )

    def around_merchant(self, merchant_id: int) -> "Clusters":
        """Return the cluster containing the given merchant."""
        return self._only(
            self.labels.filter(col("account") == merchant_uid(lit(merchant_id)))
        )

    def named(self, component_id: str) -> "Clusters":
        """Return the cluster with the given `component_id`."""
        return Clusters(self.labels.filter(col("component_id") == component_id))

    def _only(self, component_df: DataFrame) -> "Clusters":
        selected_component = broadcast(component_df.select("component_id"))
        members = self.labels.join(selected_component, "component_id", "left_semi")
        return Clusters(members.select("account", "component_id"))
