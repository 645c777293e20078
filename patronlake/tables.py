"""Names of the warehouse's sixteen core tables, and the customer profile's data dictionary.

A table's prefix identifies its medallion layer: bronze is raw, silver is cleaned and gold is
aggregated per customer. The customer profile data product has no layer prefix.
"""

from patronlake.feeds import FEEDS

BRONZE_TABLES = tuple(feed.bronze_table for feed in FEEDS)

SILVER_CUSTOMERS = "silver_customers"
SILVER_CUSTOMERS_DEDUP = "silver_customers_dedup"
SILVER_ORDERS = "silver_orders"
SILVER_ORDERS_ACTIVE = "silver_orders_active"
SILVER_PAYMENTS = "silver_payments"
SILVER_TICKETS = "silver_tickets"
SILVER_WEB_EVENTS = "silver_web_events"
SILVER_TABLES = (
    SILVER_CUSTOMERS,
    SILVER_CUSTOMERS_DEDUP,
    SILVER_ORDERS,
    SILVER_ORDERS_ACTIVE,
    SILVER_PAYMENTS,
    SILVER_TICKETS,
    SILVER_WEB_EVENTS,
)

GOLD_ORDERS = "gold_customer_orders"
GOLD_TICKETS = "gold_customer_tickets"
GOLD_ENGAGEMENT = "gold_customer_engagement"
GOLD_TABLES = (GOLD_ORDERS, GOLD_TICKETS, GOLD_ENGAGEMENT)

PROFILE = "customer_profile"

CORE_TABLES = (*BRONZE_TABLES, *SILVER_TABLES, *GOLD_TABLES, PROFILE)

# The 16-column variant of the customer profile. Built on demand, then refreshed along with the profile.
STRICT_PROFILE = "customer_profile_coded"

DATA_PRODUCT_TABLES = (PROFILE, STRICT_PROFILE)

PROFILE_DATA_DICTIONARY = {
    "customer_id": "Id of the account. The table has one row for each.",
    "first_name": "Given name on the most recent registration.",
    "last_name": "Family name on the most recent registration.",
    "email": "Email address, trimmed and in lower case.",
    "phone": "Phone number as delivered, or UNKNOWN when none was.",
    "customer_status": "State of the account in the source system, whatever its recent activity.",
    "total_orders": "Number of orders that are valid and not cancelled.",
    "total_spend": "Summed amount of those orders.",
    "average_order_value": "Mean amount of those orders to the cent, or 0 without any.",
    "first_order_date": "Day of the earliest of those orders.",
    "last_order_date": "Day of the latest of those orders.",
    "open_tickets_count": "Number of service tickets that were delivered as OPEN.",
    "resolved_tickets_count": "Number of service tickets that were delivered as RESOLVED.",
    "closed_tickets_count": "Number of service tickets that were delivered as CLOSED.",
    "web_events": "Number of different events on the site, in the app or from emails.",
    "customer_segment": "Band of total_spend: VIP, HIGH_VALUE, FREQUENT, REGULAR or OCCASIONAL.",
    "customer_activity_status": (
        "Recency of the latest order, ticket or event: ACTIVE, DORMANT, CHURNED or NO_ACTIVITY."
    ),
}

_LAYER_BY_PREFIX = {
    "feed": "source",
    "landing": "landing",
    "bronze": "bronze",
    "silver": "silver",
    "gold": "gold",
}


def get_layer(table: str) -> str:
    """Return a table's layer based on its name prefix."""
    return _LAYER_BY_PREFIX.get(table.partition("_")[0], "product")
