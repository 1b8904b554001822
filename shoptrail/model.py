"""The clickstream data model: tables, schemas and constants shared across analyses."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Event names, the purchase event type and the checkout page id that the analyses depend on.
PAGE_VIEW = "Page View"
ADD_TO_CART = "Add to Cart"
PURCHASE = "Purchase"
AD_IMPRESSION = "Ad Impression"
AD_CLICK = "Ad Click"
PURCHASE_TYPE = 3
CHECKOUT_PAGE = 12

TEXT = StringType()
INTEGER = LongType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_EVENT_FIELDS = dict(
    visit_id=TEXT, cookie_id=TEXT, page_id=INTEGER, event_type=INTEGER, event_time=TIME
)
_LINE_FIELDS = dict(file_name=TEXT, line_no=INTEGER, feed=TEXT, line_text=TEXT)

# The raw event schema sent by the site. Rows that match on these columns are duplicates of one event.
EVENT_SCHEMA = build_schema(**_EVENT_FIELDS)
EVENT_COLUMNS = tuple(_EVENT_FIELDS)

SCHEMAS = {
    "events": build_schema(**_EVENT_FIELDS, received_at=TIME),
    "users": build_schema(user_id=INTEGER, cookie_id=TEXT, start_date=DATE),
    "event_types": build_schema(event_type=INTEGER, event_name=TEXT),
    "pages": build_schema(
        page_id=INTEGER, page_name=TEXT, product_category=TEXT, product_id=INTEGER
    ),
    "campaigns": build_schema(
        campaign_id=INTEGER,
        products=INTEGER,
        campaign_name=TEXT,
        start_date=DATE,
        end_date=DATE,
    ),
    "profiles": build_schema(
        user_id=INTEGER,
        age_band=TEXT,
        gender=TEXT,
        home_region=TEXT,
        signup_channel=TEXT,
    ),
    "staged_events": build_schema(
        visit_id=TEXT, cookie_id=TEXT, page_id=TEXT, event_name=TEXT, event_time=TEXT
    ),
    "csv_lines": build_schema(**_LINE_FIELDS),
    "lookup_csv_lines": build_schema(**_LINE_FIELDS),
}

# The five source tables from which everything else is derived.
CORE_TABLES = ("events", "users", "event_types", "pages", "campaigns")

_STORED_NAMES = {
    "events": "site_events",
    "users": "user_cookies",
    "event_types": "event_identifier",
    "pages": "page_hierarchy",
    "campaigns": "campaign_identifier",
    "profiles": "user_profiles",
}


def stored_name(table: str) -> str:
    """Map a logical table name in `SCHEMAS` to its physical name in the data directory."""
    return _STORED_NAMES.get(table, table)


class SchemaError(ValueError):
    """Raised when an input table has a missing column or a column of the wrong type."""


class Clickstream:
    """One shop's tables, loaded lazily so that a job requires only the tables it reads."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> Clickstream:
        """Create a `Clickstream` from existing DataFrames, keyed by their names in `SCHEMAS`."""

        def get_table(name: str) -> DataFrame:
            if name not in tables:
                raise LookupError(
                    f"this job needs the table {name!r}, which was not given"
                )
            return tables[name]

        return cls(get_table)

    def replace(self, **tables: DataFrame) -> Clickstream:
        """Return a copy with the given tables overridden, e.g. one batch of events instead of the full log."""
        return Clickstream(
            lambda name: tables[name] if name in tables else self.table(name)
        )

    def validated(self, tables: Iterable[str] = CORE_TABLES) -> Clickstream:
        """Validate the schemas of `tables` and return a copy with each projected to its required columns.

        Raises a single `SchemaError` listing every missing or mistyped column.
        """
        schemas = {
            name: EVENT_SCHEMA if name == "events" else SCHEMAS[name] for name in tables
        }
        errors = []
        for name, schema in schemas.items():
            actual_types = dict(self.table(name).dtypes)
            for field in schema:
                expected = field.dataType.simpleString()
                actual = actual_types.get(field.name, "missing")
                if actual != expected:
                    errors.append(
                        f"{stored_name(name)}.{field.name} should be {expected} but is {actual}"
                    )
        if errors:
            raise SchemaError("; ".join(errors))
        return self.replace(
            **{
                name: self.table(name).select(*schema.names)
                for name, schema in schemas.items()
            }
        )

    @property
    def events(self) -> DataFrame:
        """One row per logged event."""
        return self.table("events")

    @property
    def users(self) -> DataFrame:
        """One row per user cookie."""
        return self.table("users")

    @property
    def event_types(self) -> DataFrame:
        """Lookup table from event type to event name."""
        return self.table("event_types")

    @property
    def pages(self) -> DataFrame:
        """One row per page; a page with a `product_id` is a product page."""
        return self.table("pages")

    @property
    def campaigns(self) -> DataFrame:
        """One row per campaign and product."""
        return self.table("campaigns")

    @property
    def profiles(self) -> DataFrame:
        """Demographic attributes, one row per user."""
        return self.table("profiles")
