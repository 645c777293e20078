"""Declarative business rules: accepted values, spend bands and activity rules."""

from dataclasses import dataclass

# Accepted values for each categorical column.
DOMAINS = {
    "customer_status": ("ACTIVE", "INACTIVE"),
    "order_status": ("COMPLETED", "DELIVERED", "PENDING", "CANCELLED"),
    "payment_status": ("SUCCESS", "FAILED", "REFUNDED"),
    "category": ("ACCOUNT", "DELIVERY", "PAYMENT", "PRODUCT"),
    "ticket_status": ("OPEN", "RESOLVED", "CLOSED"),
    "event_type": ("CART", "LOGIN", "PAGE_VIEW", "PRODUCT_VIEW", "SEARCH"),
    "channel": ("EMAIL", "MOBILE", "WEB"),
}

UNKNOWN_PHONE = "UNKNOWN"

# A row is late-arriving if it is delivered more than this many days after its event date.
ON_TIME_DAYS = 7


@dataclass(frozen=True)
class SpendBands:
    """Spend labels with inclusive lower bounds in descending order, plus a default for spend below every bound."""

    floors: tuple[tuple[str, int], ...]
    below: str

    @property
    def labels(self) -> tuple[str, ...]:
        return (*(label for label, _ in self.floors), self.below)


@dataclass(frozen=True)
class RecencyRule:
    """Activity labels, each with its maximum days since the last activity, ordered most recent first."""

    limits: tuple[tuple[str, int], ...]
    older: str
    never: str

    @property
    def labels(self) -> tuple[str, ...]:
        """The distinct labels, ordered from most to least active."""
        return tuple(
            dict.fromkeys(
                (*(label for label, _ in self.limits), self.older, self.never)
            )
        )

    @property
    def active_days(self) -> int:
        """The maximum days since the last activity for a customer to have the most active label."""
        return self.limits[0][1]


# Spend segments used in the data product.
SEGMENTS = SpendBands(
    floors=(
        ("VIP", 100_000),
        ("HIGH_VALUE", 75_000),
        ("FREQUENT", 50_000),
        ("REGULAR", 25_000),
    ),
    below="OCCASIONAL",
)

# Activity status rule for the data product, and the stricter rule for its 16-column variant.
STANDARD_ACTIVITY = RecencyRule(
    (("ACTIVE", 90), ("DORMANT", 365)), older="CHURNED", never="NO_ACTIVITY"
)
STRICT_ACTIVITY = RecencyRule(
    (("ACTIVE", 29), ("AT_RISK", 89)), older="INACTIVE", never="INACTIVE"
)
