"""Hand-computed test cases for queries otherwise checked only against their SQL definitions. All data is synthetic.

Most use the small shop dataset. Its visits are v1 (user 1, Bread Weeks: impression, click, purchase), v2 (user 1),
v3 (user 2: purchase), v4 (user 2, Spice Days: impression, purchase), v5 (user 3, Fruit Season: impression, click,
purchase), v6 (user 3, Fruit Season) and v8 (user 1). Visit v7 has an unknown cookie.
"""

from datetime import date, datetime

import pytest

from shoptrail.catalog import QUERIES
from tests import shops
from tests.comparing import assert_rows_equal
from tests.shops import ADD, BUY, VIEW, make_visit_events

JANUARY = date(2020, 1, 1)
FEBRUARY = date(2020, 2, 1)
MARCH = date(2020, 3, 1)
NEXT_JANUARY = date(2021, 1, 1)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a query on the small shop dataset with optional table overrides."""
    return lambda name, **overrides: QUERIES[name](
        spark, shops.write_shop(tmp_path, shops.small_shop() | overrides)
    )


def test_segment_engagement(answer):
    profiles = [
        (1, "young", " F ", None, "Ad"),
        (2, "young", "f", "", "ad"),
        (3, "old", "m", "Île", "AD"),
    ]
    profiles.append((4, "old", "m", "North", "mail"))
    assert_rows_equal(
        answer("segment_engagement", profiles=profiles),
        [
            ("age_band", "young", 2, 5, 3, 60.0),
            ("age_band", "old", 1, 2, 1, 50.0),
            ("gender", "f", 2, 5, 3, 60.0),
            ("gender", "m", 1, 2, 1, 50.0),
            ("home_region", "unknown", 2, 5, 3, 60.0),
            ("home_region", "île", 1, 2, 1, 50.0),
            ("signup_channel", "ad", 3, 7, 4, 57.14),
        ],
    )


def test_peak_activity(answer):
    # Two Sundays, the first with a visit that runs past midnight.
    events = make_visit_events(
        "a", "c1", "2020-01-05 23:58", (1, VIEW), (1, 42), (1, VIEW)
    )
    events += make_visit_events(
        "b", "c1", "2020-01-12 23:00", (1, VIEW)
    ) * 2 + make_visit_events(None, "c1", "2020-01-12 23:30", (1, VIEW))
    events.append(("untimed", "c1", 1, VIEW, None, datetime(2020, 1, 1)))
    assert_rows_equal(
        answer("peak_activity", events=events), [(6, 23, 5, 2), (0, 0, 1, 1)]
    )


def test_campaign_performance(answer):
    assert_rows_equal(
        answer("campaign_performance"),
        [
            ("Bread Weeks", 1, 100, 100, 100, 1),
            ("Spice Days", 1, 100, 0, 100, 1),
            ("Fruit Season", 2, 50, 50, 50, 2),
        ],
    )


def test_ad_exposure_uplift(answer):
    events = shops.small_shop()["events"] + make_visit_events(
        "v9", "c1", "2020-06-01", (1, shops.SHOW), (13, BUY)
    )
    assert_rows_equal(
        answer("ad_exposure_uplift", events=events),
        [
            ("Bread Weeks", "clicked", 1, 1, 1.0, None),
            ("Spice Days", "seen", 1, 1, 1.0, None),
            ("Fruit Season", "clicked", 1, 1, 1.0, None),
            ("Fruit Season", "none", 1, 0, 0.0, None),
            (None, "none", 3, 1, 1 / 3, 1.0),
            (None, "seen", 1, 1, 1.0, 3.0),
        ],
    )


def test_campaign_product_lift(answer):
    # Rye is promoted on the 10th and 11th, so the baseline period is the 8th and 9th.
    campaigns = [
        (1, product_id, "Rye Days", date(2020, 1, 10), date(2020, 1, 11))
        for product_id in (1, 404)
    ]
    events = (
        make_visit_events("a", "c1", "2020-01-07 23:59", (3, ADD), (3, ADD), (3, VIEW))
        * 2
    )
    events += make_visit_events(
        "b", "c1", "2020-01-09 23:59", (3, ADD), (3, ADD), (3, ADD)
    )
    events += make_visit_events(
        "c", "c1", "2020-01-11 23:57", (3, VIEW), (3, VIEW), (3, ADD), (3, ADD)
    )
    assert_rows_equal(
        answer("campaign_product_lift", events=events, campaigns=campaigns),
        [(1, 1, 1, 2, 2, 3, 1.5), (1, 404, 0, 0, 0, 0, None)],
    )


def test_drop_off_points(answer):
    # Exit pages of visits without a purchase: Till (v2), Pear (v6), Quince (v7) and Spelt (v8).
    drop_off_pages = [
        (12, "Till", 6, 1, 16.67),
        (11, "Pear", 1, 1, 100),
        (10, "Quince", 2, 1, 50),
        (4, "Spelt", 1, 1, 100),
    ]
    other_pages = [
        (1, "Start", 1),
        (3, "Rye", 2),
        (5, "Bagel", 1),
        (6, "Saffron", 1),
        (9, "Plum", 1),
    ]
    assert_rows_equal(
        answer("drop_off_points"),
        drop_off_pages + [(*page, 0, 0.0) for page in other_pages],
    )


def test_landing_page_conversion(answer):
    # The only page view in v4 is the checkout page (Till), and v8 lands on an unknown page.
    events = (
        shops.small_shop()["events"]
        + make_visit_events("v9", "c1", "2020-06-01", (1, VIEW)) * 2
    )
    assert_rows_equal(
        answer("landing_page_conversion", events=events),
        [
            (1, "Start", 2, 1, 1, 0.5, 0.5),
            (3, "Rye", 1, 0, 0, 0, 0),
            (6, "Saffron", 1, 0, 1, 0, 1),
            (9, "Plum", 1, 0, 1, 0, 1),
            (10, "Quince", 1, 1, 0, 1, 0),
            (11, "Pear", 1, 1, 0, 1, 0),
            (12, "Till", 1, 1, 1, 1, 1),
            (99, None, 1, 0, 0, 0, 0),
        ],
    )


def test_cohort_retention(answer):
    # All four users are in the January 2020 cohort. User 4 has no visits, and user 1 returns a year later.
    monthly_metrics = [
        (0, 2, 2, 0.5),
        (1, 1, 1, 0.25),
        (2, 1, 0, 0.25),
        (12, 1, 0, 0.25),
    ]
    assert_rows_equal(
        answer("cohort_retention"),
        [
            (JANUARY, month_offset, 4, *metrics)
            for month_offset, *metrics in monthly_metrics
        ],
    )


def test_rolling_active_users(answer):
    # User 1 is active on the 1st and, with another cookie, on the 2nd; user 2 on the 2nd; user 3 on the 30th.
    cookie_days = [("c1", 1), ("c2", 2), ("c3", 2), ("c4", 30), ("stranger", 31)]
    events = [
        row
        for cookie, day in cookie_days
        for row in make_visit_events("v", cookie, f"2020-01-{day:02d}", (1, VIEW))
    ]
    counts_by_day = [
        (1, 1, 1),
        (2, 2, 2),
        *[(0, 2, 2)] * 6,
        *[(0, 0, 2)] * 21,
        (1, 1, 1),
    ]
    expected = [
        (date(2020, 1, day), *user_counts)
        for day, user_counts in enumerate(counts_by_day, 1)
    ]
    assert_rows_equal(answer("rolling_active_users", events=events), expected)


def test_traffic_anomalies(answer):
    # Five Wednesdays, five Thursdays and five Fridays. Exactly 1.5 times the expected visits is still normal.
    visits_by_weekday = {1: [1, 2, 4, 9, 5], 2: [4, 0, 4, 4, 1], 3: [2, 2, 2, 2, 3]}
    visits_by_day = {
        first_day + 7 * week: count
        for first_day, counts in visits_by_weekday.items()
        for week, count in enumerate(counts)
    }
    events = [
        make_visit_events(f"v{n}", "c1", f"2020-01-{day:02d}", (1, VIEW))[0]
        for day in visits_by_day
        for n in range(visits_by_day[day])
    ]
    assert_rows_equal(
        answer("traffic_anomalies", events=events),
        [
            (date(2020, 1, 29), 5, 3, "spike"),
            (date(2020, 1, 30), 1, 4, "dip"),
            (date(2020, 1, 31), 3, 2, "normal"),
        ],
    )


def test_summary_reconciliation(answer):
    # The shared cookie has three user rows, and Rye is in two campaigns.
    users = [(1, "shared", None), (1, "shared", None), (2, "shared", None)]
    campaigns = [(campaign_id, 1, "Rye Days", JANUARY, MARCH) for campaign_id in (1, 2)]
    events = make_visit_events(
        "a", "shared", "2020-01-05", (3, VIEW), (1, VIEW), (99, VIEW), (3, 42)
    )
    events += make_visit_events("b", "stranger", "2020-01-05", (3, ADD))
    assert_rows_equal(
        answer(
            "summary_reconciliation", events=events, users=users, campaigns=campaigns
        ),
        [
            ("Page View", 3, 12, 1, 6, 1, 4),
            ("Add to Cart", 1, 2, 1, 0, 1, 0),
            (None, 1, 6, 0, 0, 1, 0),
        ],
    )


def test_source_quality_audit(answer):
    events = (
        make_visit_events("a", "c1", "2020-01-05", (1, VIEW), (99, 42))
        + make_visit_events("a", "stranger", "2020-01-06", (98, VIEW)) * 3
    )
    events += [(None, None, None, None, None, datetime(2020, 1, day)) for day in (1, 2)]
    users = [
        (1, "c1", None),
        (2, "c1", None),
        (3, "c2", None),
        (3, "c2", JANUARY),
        (None, "c2", None),
    ]
    campaigns = [
        (1, 1, "A", JANUARY, FEBRUARY),
        (1, 2, "A", JANUARY, FEBRUARY),
        (2, 404, "B", FEBRUARY, MARCH),
    ]
    campaigns.append((3, 1, "C", NEXT_JANUARY, NEXT_JANUARY))
    assert dict(
        answer(
            "source_quality_audit", events=events, users=users, campaigns=campaigns
        ).collect()
    ) == {
        **{f"null_{column}": 2 for column in shops.EVENTS_HEADER.split(",")},
        "unknown_cookie": 3,
        "unknown_page": 4,
        "unknown_type": 1,
        "repeated_event": 3,
        "visit_many_cookies": 1,
        "cookie_many_users": 1,
        "campaign_unknown_product": 1,
        "campaign_overlap": 1,
    }
