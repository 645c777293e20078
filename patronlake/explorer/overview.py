"""Summary data for the explorer's overview page, computed only from stored warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, isnotnull, lit, when

from patronlake import tables as T
from patronlake.explorer import catalog, search, views
from patronlake.operators.bloom import filter_possible_matches
from patronlake.operators.dedup import build_sort_struct
from patronlake.operators.frames import create_literal_df, union_all
from patronlake.rules import STANDARD_ACTIVITY
from patronlake.sources.scratch import materialize
from patronlake.sources.warehouse import Snapshot


def overview(snapshot: Snapshot, saved_searches: DataFrame | None = None) -> DataFrame:
    """Return the row count of each table, filter option and saved search, with the top spender where applicable.

    Activity statuses with no customers are included. A search with an invalid regex has a null count.
    """
    tables = catalog.list_tables(snapshot).selectExpr(
        "'table' AS section", "table_name AS item", "row_count"
    )
    profile = snapshot.read(T.PROFILE)
    sections = [_summarize_filter_options(profile)]
    if saved_searches is not None:
        search_counts = search.count_saved_searches(profile, saved_searches)
        sections.append(
            search_counts.select(
                lit("saved_search").alias("section"),
                col("search_id").cast("string").alias("item"),
                when(col("is_valid"), col("matched_customers")).alias("row_count"),
                "top_customer_id",
            )
        )
    items = materialize(union_all(sections))

    candidates = filter_possible_matches(
        profile,
        items.select(col("top_customer_id").alias("customer_id")),
        ["customer_id"],
    )
    is_top_spender = equal_null("top_customer_id", "customer_id") & (
        col("row_count") > 0
    )
    enriched_df = items.join(
        views.profile_cards(candidates), is_top_spender, "left"
    ).select(*items.columns, "card_label", "spend_text")
    return union_all([enriched_df, tables])


def _summarize_filter_options(profile: DataFrame) -> DataFrame:
    sort_key = build_sort_struct([-col("total_spend")], ["customer_id"]).alias(
        "customer"
    )
    facets_df = profile.select(sort_key, *search.FACETS).unpivot(
        "customer", list(search.FACETS), "section", "item"
    )
    statuses = [(search.STATUS_COLUMN, label) for label in STANDARD_ACTIVITY.labels]
    all_statuses_df = create_literal_df(
        profile.sparkSession, statuses, "section string, item string"
    )
    return (
        union_all([facets_df.filter(isnotnull("item")), all_statuses_df])
        .groupBy("section", "item")
        .agg(
            count("customer").alias("row_count"),
            F.min("customer")["customer_id"].alias("top_customer_id"),
        )
    )
