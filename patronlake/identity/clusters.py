"""Identity resolution: link accounts by shared contact details or similar names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    element_at,
    isnotnull,
    lit,
)

from patronlake.functions import money
from patronlake.functions.contacts import usable_email, usable_phone
from patronlake.functions.dates import date_desc_sort_key
from patronlake.functions.labels import spend_segment
from patronlake.functions.text import empty_as_null, lower
from patronlake.operators.components import connected_components
from patronlake.operators.dedup import build_sort_struct
from patronlake.operators.joins import lookup
from patronlake.operators.typos import match_within_one_edit
from patronlake.rules import STANDARD_ACTIVITY
from patronlake.sources.scratch import materialize


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively connected by shared emails or phones.

    Returns each account with its cluster's id (the smallest customer id) and size.

    Accounts with the same email are collapsed into one node. Nodes that share a phone are linked to a
    single hub, so the graph has fewer edges than accounts no matter how many accounts share a value.
    """
    email = usable_email(col("email"))
    phone = usable_phone("phone")
    node_keys = {"email ": email, "phone ": phone, "account ": col("customer_id")}
    node = coalesce(
        *(concat(lit(prefix), value) for prefix, value in node_keys.items())
    )
    accounts = materialize(
        customers.filter(isnotnull("customer_id")).select(
            "customer_id", node.alias("node"), phone.alias("phone")
        )
    )

    with_phone = accounts.filter(isnotnull("phone"))
    shared_phones = (
        with_phone.groupBy("phone")
        .agg(F.min("node").alias("hub"), F.max("node").alias("other"))
        .filter(col("hub") != col("other"))
    )
    components = connected_components(
        lookup(with_phone, shared_phones, ["phone"], "inner").select("node", "hub")
    )

    cluster = coalesce("component", "node").alias("cluster")
    members = materialize(
        lookup(accounts, components, ["node"]).select("customer_id", cluster)
    )
    clusters = members.groupBy("cluster").agg(
        F.min("customer_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup(members, clusters, ["cluster"], "inner").drop("cluster")


def merge_cluster_profiles(
    clusters: DataFrame, customers: DataFrame, profile: DataFrame
) -> DataFrame:
    """Merge the profiles in each cluster into one.

    Takes identity fields from the latest registration, sums the metrics and keeps the most active status.
    """
    statuses = lit(list(STANDARD_ACTIVITY.labels))
    identity_columns = ("customer_id", "first_name", "last_name", "email")
    members = clusters.join(profile, "customer_id").join(
        customers.select("customer_id", "registration_date"), "customer_id"
    )
    merged = members.groupBy("cluster_id").agg(
        count("*").alias("accounts"),
        F.min(
            build_sort_struct(
                [date_desc_sort_key("registration_date")], identity_columns
            )
        ).alias("survivor"),
        F.sum("total_orders").alias("total_orders"),
        money.total(money.to_exact_decimal(col("total_spend"))).alias("total_spend"),
        F.sum("web_events").alias("web_events"),
        F.min(array_position(statuses, col("customer_activity_status")))
        .cast("int")
        .alias("best_status"),
    )
    return merged.select(
        "cluster_id",
        "accounts",
        col("survivor.customer_id").alias("surviving_id"),
        *(f"survivor.{name}" for name in identity_columns[1:]),
        "total_orders",
        "total_spend",
        "web_events",
        spend_segment(col("total_spend")).alias("customer_segment"),
        element_at(statuses, col("best_status")).alias("customer_activity_status"),
    )


def find_similar_name_customers(customers: DataFrame) -> DataFrame:
    """Return customers whose full name is within one edit of another customer's in the same state."""
    full_name = lower(
        concat(empty_as_null("first_name"), lit(" "), empty_as_null("last_name"))
    )
    names = materialize(
        customers.select(
            "customer_id",
            empty_as_null("state").alias("state"),
            full_name.alias("name"),
        )
    )
    return match_within_one_edit(
        names, "customer_id", "state", "name"
    ).withColumnRenamed("similar", "similar_customers")
