"""Graph analytics with pages as nodes and page transitions as edges.

The event log is scanned once and aggregated into counts per page pair. The cost of all later steps
depends on the number of pages rather than on traffic volume.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from shoptrail.analytics.facts import not_null, get_page_transitions, with_purchased
from shoptrail.functions.events import sum_columns
from shoptrail.model import Clickstream
from shoptrail.operators.graphs import shortest_path_lengths, solve_fixed_point
from shoptrail.sources.folders import materialize


def _transition_counts(shop: Clickstream, *, known_pages_only: bool) -> DataFrame:
    """Count views by `page_id` and `next_page`, which is null for the last view of a visit."""
    transitions = get_page_transitions(shop, known_pages_only=known_pages_only)
    return materialize(
        transitions.groupBy("page_id", "next_page").agg(count("*").alias("views"))
    )


def _with_outgoing_totals(counts: DataFrame) -> DataFrame:
    transitions = counts.filter(not_null("next_page"))
    return transitions.withColumn(
        "moves_out", F.sum("views").over(Window.partitionBy("page_id"))
    )


def _page_totals(counts: DataFrame) -> DataFrame:
    incoming = counts.select(
        col("next_page").alias("page_id"), col("views").alias("moves_in")
    )
    combined = counts.unionByName(
        incoming.filter(not_null("page_id")), allowMissingColumns=True
    )
    return combined.groupBy("page_id").agg(*sum_columns("views", "moves_in"))


def page_importance(shop: Clickstream, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank and incoming transition count of each viewed page.

    Teleportation is uniform, including from dangling nodes, and only scales the result. PageRank is
    therefore the normalised solution of `x = 1 + damping * (flow into the page)`.
    """
    counts = _transition_counts(shop, known_pages_only=False)
    pages = _page_totals(counts)
    incoming_edges = _with_outgoing_totals(counts).select(
        col("next_page").alias("node"),
        col("page_id").alias("other"),
        (damping * col("views") / col("moves_out")).alias("weight"),
    )
    scores = solve_fixed_point(
        pages.select(col("page_id").alias("node"), lit(1.0).alias("score")),
        incoming_edges,
    )
    importance = col("score") / scores.agg(F.sum("score")).scalar()
    scored_pages = pages.join(scores.withColumnRenamed("node", "page_id"), "page_id")
    return scored_pages.select("page_id", importance.alias("importance"), "moves_in")


def purchase_probability_by_page(shop: Clickstream) -> DataFrame:
    """Compute each viewed page's purchase probability and expected remaining views using a Markov chain."""
    # Keep visit_id only on a visit's last view, where it is needed to look up whether the visit purchased.
    transitions = get_page_transitions(shop, known_pages_only=False)
    transitions = transitions.withColumn(
        "visit_id", when(col("next_page").isNull(), col("visit_id"))
    )
    transitions = transitions.groupBy("page_id", "next_page", "visit_id").agg(
        count("*").alias("views")
    )
    counts = with_purchased(transitions, shop).groupBy(
        col("page_id").alias("node"), col("next_page").alias("other")
    )
    counts = materialize(
        counts.agg(*sum_columns("views"), count_if("purchased").alias("purchases"))
    )

    edges = counts.withColumn(
        "weight", col("views") / F.sum("views").over(Window.partitionBy("node"))
    )
    pages = counts.groupBy("node").agg(
        F.sum("views").alias("views"),
        (F.sum("purchases") / F.sum("views")).alias("purchase_chance"),
        (
            F.sum(when(not_null("other"), col("views")).otherwise(0)) / F.sum("views")
        ).alias("remaining_views"),
    )
    solution = solve_fixed_point(
        pages.drop("views"),
        edges.filter(not_null("other")).select("node", "other", "weight"),
    )
    return (
        pages.select("node", "views")
        .join(solution, "node")
        .withColumnRenamed("node", "page_id")
    )


def page_click_depth(
    shop: Clickstream, min_share: Fraction = Fraction(1, 50)
) -> DataFrame:
    """Compute each page's minimum click depth from the top landing page, or null if it is unreachable.

    Only edges with at least `min_share` of their source page's outgoing transitions are included.
    """
    counts = _transition_counts(shop, known_pages_only=True)
    is_frequent = (
        col("views") * min_share.denominator >= col("moves_out") * min_share.numerator
    )
    edges = (
        _with_outgoing_totals(counts)
        .filter(is_frequent)
        .select(col("page_id").alias("a"), col("next_page").alias("b"))
    )
    # A view with no incoming transition is the first view of its visit.
    landing_count = col("views") - col("moves_in")
    source_node = (
        _page_totals(counts)
        .orderBy(landing_count.desc(), "page_id")
        .limit(1)
        .select(col("page_id").alias("node"))
    )
    depths = shortest_path_lengths(edges, source_node).toDF("page_id", "click_depth")
    return shop.pages.select("page_id", "page_name").join(depths, "page_id", "left")
