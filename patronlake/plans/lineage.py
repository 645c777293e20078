"""Lineage of the core tables.

Each feed has its own linear pipeline, in which every table is derived from the previous one. The
pipelines are joined only in the customer profile.
"""

from collections.abc import Callable
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from patronlake import tables as T
from patronlake.feeds import (
    CUSTOMERS,
    FEEDS,
    ORDERS,
    PAYMENTS,
    TICKETS,
    WEB_EVENTS,
    Feed,
)
from patronlake.period import REPORT_DATE
from patronlake.plans import gold, profile, silver
from patronlake.sources.archive import Archive
from patronlake.sources.scratch import materialize

Step = Callable[[DataFrame], DataFrame]

STEPS_BY_FEED: dict[Feed, dict[str, Step]] = {
    CUSTOMERS: {
        T.SILVER_CUSTOMERS: silver.clean_customers,
        T.SILVER_CUSTOMERS_DEDUP: silver.dedup_customers,
    },
    ORDERS: {
        T.SILVER_ORDERS: silver.dedup_orders,
        T.SILVER_ORDERS_ACTIVE: silver.active_orders,
        T.GOLD_ORDERS: gold.order_metrics,
    },
    PAYMENTS: {T.SILVER_PAYMENTS: silver.clean_payments},
    TICKETS: {
        T.SILVER_TICKETS: silver.clean_tickets,
        T.GOLD_TICKETS: gold.ticket_metrics,
    },
    WEB_EVENTS: {
        T.SILVER_WEB_EVENTS: silver.clean_events,
        T.GOLD_ENGAGEMENT: gold.engagement_metrics,
    },
}

PROFILE_INPUTS = (T.SILVER_CUSTOMERS_DEDUP, *T.GOLD_TABLES)

# Tables built with an aggregation or join. The others use only narrow transformations.
SHUFFLED_TABLES = (T.SILVER_ORDERS, *PROFILE_INPUTS, T.PROFILE)

FEED_BY_BRONZE_TABLE = {feed.bronze_table: feed for feed in FEEDS}

_STEPS_BY_TABLE = {
    name: step for steps in STEPS_BY_FEED.values() for name, step in steps.items()
}


def get_feed_tables(feed: Feed) -> list[str]:
    """Return the tables derived from a feed, in build order."""
    return [feed.bronze_table, *STEPS_BY_FEED[feed]]


def get_table_inputs(name: str) -> tuple[str, ...]:
    """Return the direct upstream tables or feed of a core table, or an empty tuple for any other table."""
    if name == T.PROFILE:
        return PROFILE_INPUTS
    edges = (
        edge
        for feed in FEEDS
        for edge in pairwise([feed.source_table, *get_feed_tables(feed)])
    )
    return tuple(upstream for upstream, downstream in edges if downstream == name)


def derive_table(
    name: str, read_table: Callable[[str], DataFrame], as_of: date | None = None
) -> DataFrame:
    """Build the lazy DataFrame for a silver, gold or customer profile table, loading inputs with `read_table`."""
    inputs = map(read_table, get_table_inputs(name))
    return (
        profile.customer_profile(*inputs, as_of)
        if name == T.PROFILE
        else _STEPS_BY_TABLE[name](*inputs)
    )


class PlannedTables:
    """The core tables as lazy DataFrames built directly from an archive, for jobs that need no warehouse."""

    def __init__(self, archive: Archive, as_of: date | None = None):
        self.archive = archive
        self.as_of = as_of or date.today()
        self._plans: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """Return the lazy DataFrame for a core table."""
        if name not in self._plans:
            feed = FEED_BY_BRONZE_TABLE.get(name)
            self._plans[name] = (
                self.archive.rows(feed)
                if feed
                else derive_table(name, self.read, self.as_of)
            )
        return self._plans[name]

    def keep(self, name: str, persist: Step = materialize) -> DataFrame:
        """Materialize a table, in scratch space by default, so that later plans reuse the result."""
        self._plans[name] = persist(self.read(name))
        return self._plans[name]

    def customer_value(self) -> DataFrame:
        """Return the part of the profile that depends only on customers and orders."""
        return profile.customer_value(
            self.read(T.SILVER_CUSTOMERS_DEDUP), self.read(T.GOLD_ORDERS)
        )


def plan_tables(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> PlannedTables:
    """Return lazy core tables over the full archive in `data_dir`."""
    return PlannedTables(Archive(spark, data_dir), as_of)
