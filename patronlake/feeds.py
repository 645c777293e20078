"""The five source feeds and their schemas.

Schemas are declared rather than inferred: inference would read a phone number as an integer and
lose its leading zero.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
DATE = DateType()
MONEY = DecimalType(18, 2)

LOAD_DATE = "load_date"


@dataclass(frozen=True)
class Feed:
    """A feed's name and file schema. The first column is the record ID."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def date_column(self) -> str:
        return next(field.name for field in self.schema if field.dataType == DATE)

    @property
    def amount_column(self) -> str | None:
        return next(
            (field.name for field in self.schema if field.dataType == MONEY), None
        )

    @property
    def delivered_schema(self) -> StructType:
        """The file schema with the load date column appended."""
        return StructType([*self.schema.fields, StructField(LOAD_DATE, DATE)])

    @property
    def source_table(self) -> str:
        return f"feed_{self.name}"

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"


def _make_feed(name: str, **columns: DataType) -> Feed:
    return Feed(
        name,
        StructType(
            [StructField(column, data_type) for column, data_type in columns.items()]
        ),
    )


CUSTOMERS = _make_feed(
    "customers",
    customer_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    phone=TEXT,
    state=TEXT,
    registration_date=DATE,
    customer_status=TEXT,
)
ORDERS = _make_feed(
    "orders",
    order_id=TEXT,
    customer_id=TEXT,
    order_date=DATE,
    order_amount=MONEY,
    order_status=TEXT,
)
PAYMENTS = _make_feed(
    "payments",
    payment_id=TEXT,
    order_id=TEXT,
    payment_date=DATE,
    payment_amount=MONEY,
    payment_status=TEXT,
)
TICKETS = _make_feed(
    "tickets",
    ticket_id=TEXT,
    customer_id=TEXT,
    ticket_date=DATE,
    category=TEXT,
    ticket_status=TEXT,
)
WEB_EVENTS = _make_feed(
    "web_events",
    event_id=TEXT,
    customer_id=TEXT,
    event_date=DATE,
    event_type=TEXT,
    channel=TEXT,
)

FEEDS = (CUSTOMERS, ORDERS, PAYMENTS, TICKETS, WEB_EVENTS)

# Payments are cleaned and reconciled, but the profile does not use them.
PROFILE_FEEDS = (CUSTOMERS, ORDERS, TICKETS, WEB_EVENTS)

# (child, parent) pairs; the child has the parent's ID column as a foreign key.
RELATIONSHIPS = (
    (ORDERS, CUSTOMERS),
    (TICKETS, CUSTOMERS),
    (WEB_EVENTS, CUSTOMERS),
    (PAYMENTS, ORDERS),
)
