"""Reporting job that rebuilds the summaries and writes the traffic, funnel and campaign report tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import NumericType

from shoptrail.analytics import campaigns, carts, facts, funnel, traffic, users
from shoptrail.model import Clickstream
from shoptrail.operators.relational import union_with_label
from shoptrail.plans.derived import (
    CATEGORY_SUMMARY,
    PRODUCT_SUMMARY,
    VISIT_SUMMARY,
    store_summaries,
)
from shoptrail.session import run_concurrently
from shoptrail.sources.folders import materialize
from shoptrail.sources.inputs import open_clickstream
from shoptrail.sources.tables import Store

SINGLE_ROW_ANSWERS = (
    "users_and_cookies",
    "purchase_visit_pct",
    "checkout_no_purchase",
    "purchase_ad_mix",
)


def _build_answers(
    clickstream: Clickstream, summaries: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    event_counts = clickstream.replace(
        events=materialize(facts.aggregate_event_counts(clickstream).events)
    )
    funnel_summary = funnel.both_levels(
        summaries[PRODUCT_SUMMARY], summaries[CATEGORY_SUMMARY]
    )
    visits = summaries[VISIT_SUMMARY]
    return {
        "users_and_cookies": users.users_and_cookies(clickstream),
        "monthly_visits": traffic.monthly_visits(clickstream),
        "event_type_counts": traffic.event_type_counts(event_counts),
        "purchase_visit_pct": traffic.purchase_visit_pct(clickstream),
        "checkout_no_purchase": traffic.checkout_no_purchase(event_counts),
        "top_pages": traffic.top_pages(event_counts),
        "category_activity": traffic.category_activity(event_counts),
        "purchase_events_by_product": carts.purchase_events_by_product(event_counts),
        "funnel_leaders": funnel.funnel_leaders(funnel_summary),
        "view_to_purchase_ranking": funnel.view_to_purchase_ranking(funnel_summary),
        "average_conversion_rates": funnel.average_conversion_rates(funnel_summary),
        "campaign_user_exposure": campaigns.campaign_user_exposure(visits),
        "purchase_ad_mix": campaigns.purchase_ad_mix(visits),
        "campaign_visit_share": campaigns.campaign_visit_share(
            visits, clickstream.campaigns
        ),
    }


def compute_measures(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute the named aggregates and unpivot them into (`measure`, `figure`) rows."""
    aggregated = df.agg(
        *(expr.cast("double").alias(measure) for measure, expr in aggregates.items())
    )
    return aggregated.unpivot([], list(aggregates), "measure", "figure")


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Return totals for reconciliation: the row count and the sum of each numeric column except IDs and type codes."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return compute_measures(
        df,
        row_count=count("*"),
        **{c: F.sum(c) for c in numeric_columns if not c.endswith(("_id", "_type"))},
    )


def _compute_key_measures(name: str, result: DataFrame) -> DataFrame:
    return compute_control_totals(
        result if name in SINGLE_ROW_ANSWERS else result.select()
    )


def store_answers(
    clickstream: Clickstream, summaries: dict[str, DataFrame], store: Store
) -> dict[str, DataFrame]:
    """Overwrite the fourteen report tables, and return them as read back from storage."""
    results = _build_answers(clickstream, summaries)
    stored = run_concurrently(
        store.spark,
        (partial(store.table(name).replace, df) for name, df in results.items()),
    )
    return dict(zip(results, stored))


def report_on_warehouse(warehouse: Store) -> DataFrame:
    """Write all report tables to a warehouse using only its own tables, and return each result's control totals."""
    summaries = {
        name: warehouse.table(name).read()
        for name in (PRODUCT_SUMMARY, CATEGORY_SUMMARY, VISIT_SUMMARY)
    }
    results = summaries | store_answers(
        open_clickstream(warehouse.spark, warehouse.folder), summaries, warehouse
    )
    return union_with_label(
        "result_name",
        {name: compute_control_totals(result) for name, result in results.items()},
    )


def build_report(clickstream: Clickstream, store: Store) -> DataFrame:
    """Validate the inputs, then overwrite the three summaries and all report tables.

    Funnel and campaign queries read from the stored summaries. Every table is fully overwritten, so
    rerunning after an interruption completes the report. Returns each stored result's row count, and
    the values of single-row results.
    """
    clickstream = clickstream.validated()
    summaries = store_summaries(clickstream, store)
    results = summaries | store_answers(clickstream, summaries, store)
    return union_with_label(
        "result_name",
        {name: _compute_key_measures(name, result) for name, result in results.items()},
    )
