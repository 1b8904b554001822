"""Tests for analytics queries against hand-computed results on the small shop dataset."""

from datetime import datetime

import pytest

from shoptrail import open_clickstream
from shoptrail.analytics import campaigns, carts, journeys, traffic, users, visits
from shoptrail.analytics.facts import aggregate_event_counts
from tests.comparing import assert_rows_equal, to_row_multiset


@pytest.fixture(scope="module")
def shop(spark, small_dir):
    return open_clickstream(spark, small_dir)


def test_visit_summary(shop):
    assert_rows_equal(
        visits.visit_summary(shop),
        [
            (
                1,
                "v1",
                datetime(2020, 1, 5, 10),
                9,
                2,
                1,
                1,
                1,
                "Bread Weeks",
                "Bagel, Rye",
            ),
            (1, "v2", datetime(2020, 1, 14, 9), 5, 2, 0, 0, 0, None, "Rye, Quince"),
            (
                2,
                "v3",
                datetime(2020, 1, 15),
                7,
                3,
                1,
                0,
                0,
                None,
                "Saffron, Saffron, Saffron",
            ),
            (
                2,
                "v4",
                datetime(2020, 1, 20, 12),
                4,
                1,
                1,
                1,
                0,
                "Spice Days",
                "Vanilla",
            ),
            (3, "v5", datetime(2020, 2, 10, 8), 7, 1, 1, 2, 1, "Fruit Season", "Plum"),
            (3, "v6", datetime(2020, 3, 1, 8), 1, 0, 0, 0, 0, "Fruit Season", None),
            (1, "v8", datetime(2021, 1, 5, 10, 2), 1, 0, 0, 0, 0, None, None),
        ],
    )


def test_visit_summary_with_views_only_and_whole_campaign_days(shop):
    summary_rows = to_row_multiset(
        visits.visit_summary(shop, views_only=True, whole_days=True),
        "visit_id",
        "page_views",
        "campaign",
    )
    assert {
        ("v1", 4, "Bread Weeks"),
        ("v2", 3, "Bread Weeks"),
        ("v3", 3, "Spice Days"),
    } <= set(summary_rows)


def test_wide_table_preserves_all_events(shop):
    wide_pdf = visits.wide_events(shop).toPandas()
    assert (
        len(wide_pdf),
        wide_pdf.campaign_id.count(),
        wide_pdf.user_id.isna().sum(),
    ) == (38, 19, 2)


def test_traffic_metrics(shop):
    assert_rows_equal(users.users_and_cookies(shop), [(4, 1.0, 1.25)])
    assert traffic.monthly_visits(shop).collect() == [
        (1, "January", 6),
        (2, "February", 1),
        (3, "March", 1),
    ]
    assert [
        row.counts
        for row in traffic.event_type_counts(aggregate_event_counts(shop)).collect()
    ] == [17, 10, 4, 4, 2]
    assert_rows_equal(traffic.purchase_visit_pct(shop), [(8, 4, 50.0)])
    assert_rows_equal(
        traffic.category_activity(aggregate_event_counts(shop)),
        [("Bread", 4, 3), ("Spice", 1, 4), ("Fruit", 4, 3)],
    )
    assert_rows_equal(
        traffic.top_pages(aggregate_event_counts(shop), k=2),
        [
            ("events", 1, "Till", 6),
            ("events", 2, "Start", 5),
            ("views", 1, "Till", 6),
            ("views", 2, "Quince", 2),
        ],
    )


def test_checkout_abandonment_by_event_and_by_visit(shop):
    assert_rows_equal(
        traffic.checkout_no_purchase(aggregate_event_counts(shop)), [(6, 4, 33.33)]
    )
    assert_rows_equal(traffic.checkout_abandonment(shop), [(5, 1, 20.0)])
    assert_rows_equal(
        traffic.checkout_abandonment(shop, checkout_page=404), [(0, 0, None)]
    )


def test_purchased_products_come_from_carts_not_purchase_events(shop):
    assert_rows_equal(
        carts.purchase_events_by_product(aggregate_event_counts(shop)), [(None, 4)]
    )
    assert carts.top_products_by_purchases(shop).collect() == [(1, 1), (3, 1), (4, 1)]


def test_campaign_metrics(shop):
    visits_df = visits.campaign_visits(shop)
    campaign_exposures = [
        ("Bread Weeks", 1, 1, 0),
        ("Spice Days", 2, 1, 0),
        ("Fruit Season", 3, 1, 1),
    ]
    assert_rows_equal(
        campaigns.campaign_user_exposure(visits_df),
        [*campaign_exposures, (None, 1, 0, 2), (None, 2, 0, 1)],
    )
    assert_rows_equal(campaigns.purchase_ad_mix(visits_df), [(25, 25, 0, 50)])
    assert_rows_equal(
        campaigns.campaign_visit_share(visits_df, shop.campaigns),
        [("bread weeks", 1, 25), ("spice days", 1, 25), ("fruit season", 2, 50)],
    )


def test_event_sequences_and_navigation_paths_with_custom_lengths(shop):
    assert_rows_equal(journeys.event_sequences(shop, length=2, k=1), [(1, 1, 2, 7, 5)])
    assert_rows_equal(
        journeys.navigation_paths(shop, depth=2, k=2),
        [(1, "Pear", 1, 0), (2, "Plum > Till", 1, 1)],
    )
