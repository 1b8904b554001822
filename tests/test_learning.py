"""Test model accuracy on the holdout period and check for data leakage from that period."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from shoptrail import open_clickstream
from shoptrail.definitions import get_sql_definition
from shoptrail.functions.times import day_start
from shoptrail.learning import (
    forecast,
    next_page,
    propensity,
    queries,
    recommendations,
    retention,
    uplift,
)
from shoptrail.learning.queries import FORECAST_START, LEARNING_CUTOFF, RETURN_CUTOFF
from shoptrail.learning.scoring import ProbabilityModel
from tests.comparing import assert_matches_sql, connect, to_row_multiset
from tests.shops import BUY, SHOW, VIEW, create_df, make_visit_events

USER_EVENTS_SQL = f"({get_sql_definition('user_events')})"


def area_under_roc(scores, labels):
    positives = scores[labels].to_numpy()[:, None]
    negatives = scores[~labels].to_numpy()
    return np.mean((positives > negatives) + (positives == negatives) / 2)


def shop_before(spark, data_dir, cutoff):
    clickstream = open_clickstream(spark, data_dir)
    return clickstream.replace(
        events=clickstream.events.where(col("event_time") < day_start(cutoff))
    )


def test_purchase_propensity(spark, given_dir, store):
    scored_df = queries.purchase_propensity(spark, given_dir, store.folder)
    sql = f"""SELECT visit_id, min(event_time) FILTER (event_name = 'Add to Cart') AS first_add_time,
                     count(*) FILTER (event_name = 'Purchase') > 0 AS purchased
              FROM ({get_sql_definition("named_events")}) WHERE visit_id IS NOT NULL AND event_time IS NOT NULL
              GROUP BY visit_id HAVING first_add_time >= '{LEARNING_CUTOFF}'"""
    assert_matches_sql(scored_df.drop("score"), sql, given_dir)
    visits = scored_df.toPandas()
    metrics = store.table("purchase_propensity_quality").read().first()
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(visits.score, visits.purchased)
    )
    assert metrics.area_under_roc >= 0.58
    assert visits.score.mean() == pytest.approx(visits.purchased.mean(), abs=0.1)
    assert ProbabilityModel.load(metrics.model_path).pipeline.stages

    # Check for leakage by truncating the event log at a converting visit's first add-to-cart event.
    cutoff_time = (
        visits[visits.purchased].first_add_time.sort_values().iloc[100].to_pydatetime()
    )
    clickstream = open_clickstream(spark, given_dir)
    clickstream = clickstream.replace(
        events=clickstream.events.where(f"event_time <= TIMESTAMP_NTZ '{cutoff_time}'")
    )
    truncated_scores_df = propensity.purchase_propensity(
        clickstream, store, LEARNING_CUTOFF
    )
    expected = (
        visits[visits.first_add_time <= cutoff_time]
        .set_index("visit_id")
        .score.to_dict()
    )
    assert dict(
        truncated_scores_df.select("visit_id", "score").collect()
    ) == pytest.approx(expected, abs=1e-9)


def test_later_purchase_with_original_cookie_does_not_leak_into_score(
    spark, given_dir, store
):
    # Synthetic shoppers with three orders each. Their first add-to-cart after the cutoff has a null or different cookie.
    clickstream = open_clickstream(spark, given_dir)
    known_events = []
    future_events = []
    event_codes = {name: code for code, name in clickstream.event_types.collect()}
    view, add, buy = (
        (3, event_codes[name]) for name in ("Page View", "Add to Cart", "Purchase")
    )
    for cookie, add_cookie in (("returning", None), ("a returning", "b returning")):
        known_events += [
            row
            for day in "123"
            for row in make_visit_events(
                cookie + day, cookie, f"2024-05-0{day}", add, buy
            )
        ]
        known_events += make_visit_events(
            cookie, cookie, "2024-12-01 10:00", view
        ) + make_visit_events(cookie, add_cookie, "2024-12-01 10:01", add)
        future_events += make_visit_events(cookie, cookie, "2024-12-01 10:09", buy)

    def score_visits(events):
        extended = clickstream.replace(
            events=clickstream.events.unionByName(create_df(spark, events, "events"))
        )
        scored_df = propensity.purchase_propensity(extended, store, LEARNING_CUTOFF)
        return dict(
            scored_df.where(col("visit_id").endswith("returning"))
            .select("visit_id", "score")
            .collect()
        )

    baseline_scores = score_visits(known_events)
    assert len(baseline_scores) == 2 and score_visits(
        known_events + future_events
    ) == pytest.approx(baseline_scores, abs=1e-9)


def test_user_return_prediction(spark, given_dir, store):
    scored_df = queries.user_return_prediction(spark, given_dir, store.folder)
    sql = f"""SELECT user_id, max(event_time) FILTER (event_time < '{RETURN_CUTOFF}') AS last_seen,
                     bool_or(event_time::DATE - DATE '{RETURN_CUTOFF}' BETWEEN 0 AND 59) AS returned
              FROM {USER_EVENTS_SQL} GROUP BY user_id HAVING last_seen IS NOT NULL"""
    assert_matches_sql(scored_df.drop("score"), sql, given_dir)
    users = scored_df.toPandas()
    assert area_under_roc(users.score, users.returned) >= 0.74
    assert users.score.mean() == pytest.approx(users.returned.mean(), abs=0.15)

    truncated_scores_df = retention.user_return_prediction(
        shop_before(spark, given_dir, RETURN_CUTOFF), store, RETURN_CUTOFF
    )
    expected = users.set_index("user_id").score.to_dict()
    assert dict(
        truncated_scores_df.select("user_id", "score").collect()
    ) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("folder", ["given_dir", "awkward_dir"])
def test_recommendations(spark, request, store, folder):
    data_dir = request.getfixturevalue(folder)
    conn = connect(data_dir)
    products = [
        row[0]
        for row in conn.sql("SELECT DISTINCT product_id FROM page_hierarchy").fetchall()
        if row[0]
    ]
    adds_sql = f"""SELECT DISTINCT user_id, product_id, event_time < '{LEARNING_CUTOFF}'
               FROM {USER_EVENTS_SQL} JOIN page_hierarchy USING (page_id)
               WHERE event_name = 'Add to Cart' AND product_id IS NOT NULL AND event_time IS NOT NULL"""
    train_items, holdout_items = {}, {}
    for user, product, before_cutoff in conn.sql(adds_sql).fetchall():
        (train_items if before_cutoff else holdout_items).setdefault(user, set()).add(
            product
        )

    result_df = queries.product_recommendations(spark, data_dir, store.folder)
    rankings = {}
    for user, rank, product in result_df.collect():
        rankings.setdefault(user, {})[product] = rank
    popular_products = sorted(
        products,
        key=lambda product: (
            -sum(product in items for items in train_items.values()),
            product,
        ),
    )
    baseline = {
        user: [product for product in popular_products if product not in items][:10]
        for user, items in train_items.items()
    }
    assert set(rankings) == {user for user in train_items if baseline[user]}
    for user, ranks in rankings.items():
        assert sorted(ranks.values()) == list(range(1, len(baseline[user]) + 1))
        assert set(ranks) <= set(products) - train_items[user]

    new_items = {
        user: holdout_items.get(user, set()) - items
        for user, items in train_items.items()
    }
    hits = [
        sum(
            bool(new_items[user] & set(recommended))
            for user, recommended in model.items()
        )
        for model in (new_items, rankings, baseline)
    ]
    assert list(store.table("product_recommendations_quality").read().first()) == hits
    if hits[0] >= 100:
        assert hits[1] > hits[2]
        train_clickstream = shop_before(spark, data_dir, LEARNING_CUTOFF)
        assert to_row_multiset(
            recommendations.product_recommendations(
                train_clickstream, store, LEARNING_CUTOFF
            )
        ) == to_row_multiset(result_df)


def test_behaviour_segments(spark, given_dir, store):
    result_df = queries.user_behaviour_segments(spark, given_dir, store.folder)
    sql = f"""SELECT user_id, count(DISTINCT visit_id) AS visits,
                     count(*) FILTER (event_name = 'Page View') AS page_views,
                     count(*) FILTER (event_name = 'Add to Cart') AS cart_adds,
                     count(*) FILTER (event_name = 'Purchase') AS purchases,
                     count(*) FILTER (event_name = 'Ad Click') AS ad_clicks
              FROM {USER_EVENTS_SQL} GROUP BY user_id"""
    assert_matches_sql(result_df.drop("segment"), sql, given_dir)

    users = result_df.toPandas()
    features = np.log1p(users.drop(columns=["user_id", "segment"]).to_numpy())
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.mean(
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == users.segment
        )
        >= 0.95
    )
    assert ((features - centroids[users.segment]) ** 2).sum() <= 0.36 * (
        features**2
    ).sum()
    stored_centroids = sorted(store.table("user_segment_centres").read().collect())
    assert [row.users for row in stored_centroids] == list(np.bincount(users.segment))
    assert np.array([row.centre for row in stored_centroids]) == pytest.approx(
        centroids
    )


def test_next_page_prediction(spark, given_dir, store):
    result_df = queries.next_page_prediction(spark, given_dir, store.folder)
    views_sql = f"({get_sql_definition('page_views')})"
    holdout_sql = f"""SELECT visit_id, page_id, event_time, next_page AS next_page_id FROM {views_sql}
                WHERE event_time >= '{LEARNING_CUTOFF}' AND next_page IS NOT NULL"""
    baseline_sql = f"""SELECT page_id, next_page AS next_page_id FROM {views_sql} WHERE next_time < '{LEARNING_CUTOFF}'
                GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY count(*) DESC, next_page) = 1"""
    assert_matches_sql(result_df.drop("predicted_page_id"), holdout_sql, given_dir)
    baseline_hits = len(
        connect(given_dir).sql(
            f"FROM ({holdout_sql}) JOIN ({baseline_sql}) USING (page_id, next_page_id)"
        )
    )

    metrics = store.table("next_page_prediction_quality").read().first()
    hits = result_df.where("predicted_page_id = next_page_id").count()
    assert metrics[1:] == pytest.approx(
        (hits / metrics.views, baseline_hits / metrics.views)
    )
    assert hits > baseline_hits

    model = to_row_multiset(store.table("next_page_model").read())
    next_page.next_page_prediction(
        shop_before(spark, given_dir, LEARNING_CUTOFF), store, LEARNING_CUTOFF
    )
    assert to_row_multiset(store.table("next_page_model").read()) == model


@pytest.mark.parametrize(
    ("folder", "allowed_error"), [("given_dir", 0.35), ("large_dir", 0.15)]
)
def test_daily_visits_forecast(spark, request, folder, allowed_error):
    data_dir = request.getfixturevalue(folder)
    result_df = queries.daily_visits_forecast(spark, data_dir)
    sql = f"""SELECT DATE '{FORECAST_START}' + range::INTEGER AS forecast_date,
                     count(DISTINCT visit_id) AS actual_visits
              FROM range(31) LEFT JOIN site_events ON event_time::DATE - DATE '{FORECAST_START}' = range GROUP BY ALL"""
    assert_matches_sql(result_df.drop("forecast_visits"), sql, data_dir)
    days = result_df.toPandas().set_index("forecast_date")
    assert (
        days.forecast_visits - days.actual_visits
    ).abs().sum() <= allowed_error * days.actual_visits.sum()

    no_holdout_forecast_df = forecast.daily_visits_forecast(
        shop_before(spark, data_dir, FORECAST_START), FORECAST_START, 31
    )
    assert dict(
        no_holdout_forecast_df.drop("actual_visits").collect()
    ) == pytest.approx(days.forecast_visits.to_dict())


@pytest.fixture
def forecast_week(spark, small_dir):
    """Return a function that forecasts Wednesday to Tuesday from synthetic visit counts keyed by age in days."""

    def run_forecast(visits_by_age):
        visits_by_date = {
            str(date(2025, 1, 1) - timedelta(age)): visits
            for age, visits in visits_by_age.items()
        }
        events = [
            make_visit_events(f"v{n}", "c", day, (1, VIEW))[0]
            for day, visits in visits_by_date.items()
            for n in range(visits)
        ]
        clickstream = open_clickstream(spark, small_dir).replace(
            events=create_df(spark, events, "events")
        )
        return [
            row[2]
            for row in sorted(
                forecast.daily_visits_forecast(
                    clickstream, date(2025, 1, 1), 7
                ).collect()
            )
        ]

    return run_forecast


def counts_with_saturday_peak(ages):
    return {age: 36 if age % 7 == 4 else 16 for age in ages}


def test_forecast_learns_weekly_seasonality_from_ten_days(forecast_week):
    predictions = forecast_week(counts_with_saturday_peak(range(1, 11)))
    assert predictions == pytest.approx([16, 16, 16, 36, 16, 16, 16], rel=0.15)


def test_forecast_uses_four_years_of_history_and_tolerates_outlier_timestamp(
    forecast_week,
):
    history = counts_with_saturday_peak(range(1, 1_462))
    assert forecast_week(history | {100_000: 1}) == pytest.approx(
        [16, 16, 16, 36, 16, 16, 16], rel=0.01
    )
    assert forecast_week(
        counts_with_saturday_peak(range(1_100, 1_462))
    ) == pytest.approx([16, 16, 16, 36, 16, 16, 16], rel=0.05)


def test_uplift_targets_users_who_respond_to_ads(spark, small_dir, store):
    # Synthetic visits: ad exposure triples the purchase rate for even user IDs and has no effect on odd ones.
    rng, events = np.random.default_rng(0), []
    for i in range(6_000):
        user, exposed = i % 300, rng.random() < 0.5
        purchased = rng.random() < (0.6 if exposed and user % 2 == 0 else 0.2)
        steps = [(1, VIEW), *[(1, SHOW)] * exposed, *[(13, BUY)] * purchased]
        events += make_visit_events(
            f"v{i}", f"c{user}", f"2024-{i // 500 + 1:02d}-{i % 28 + 1:02d}", *steps
        )
    profiles = [
        (user, None, None, None, ["Social", "search"][user % 2]) for user in range(310)
    ]
    clickstream = open_clickstream(spark, small_dir).replace(
        events=create_df(spark, events, "events"),
        users=create_df(
            spark, [(user, f"c{user}", None) for user in range(310)], "users"
        ),
        profiles=create_df(spark, profiles, "profiles"),
    )
    users = uplift.ad_uplift_targeting(clickstream, store, LEARNING_CUTOFF).toPandas()

    assert sorted(users.user_id) == list(range(310))
    assert list(users.groupby(users.user_id % 2).uplift.mean()) == pytest.approx(
        [0.4, 0.0], abs=0.07
    )
    assert users.target.mean() == pytest.approx(0.2, abs=0.03)
    assert set(users[users.target].user_id % 2) == {0}
    observed_uplift = dict(
        store.table("ad_uplift_targeting_quality")
        .read()
        .select("target", "observed_uplift")
        .collect()
    )
    assert observed_uplift[True] > observed_uplift[False]
