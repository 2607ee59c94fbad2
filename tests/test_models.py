"""Test models against brute-force reference implementations and held-out data."""

import math

import numpy as np
import pytest

from farefence.definitions import sql_definitions
from farefence.models.fair_price import predict_prices, train_price_model
from farefence.models.fare_response import fit_response, recommend_fares
from farefence.models.strategies import (
    STRATEGY_FEATURES,
    cluster_operators,
    refine_clusters,
)
from farefence.sources.literals import create_literal_df
from farefence.sources.workspace import materialize
from farefence.stages.urgency import score_listings
from tests.builders import make_bulk_listings, day, make_df, history, ours, rivals
from tests.comparing import collect_rows

SQL_DEFINITIONS = sql_definitions()


def trim_outliers(prices: list[float]) -> dict:
    remaining, iterations = prices, 0
    while True:
        q1, median, q3 = map(float, np.quantile(remaining, [0.25, 0.5, 0.75]))
        margin = 1.5 * round(q3 - q1, 9)
        inliers = [
            p
            for p in remaining
            if round(median - margin, 9) <= p <= round(median + margin, 9)
        ]
        if inliers == remaining:
            stats = {
                "min_price": min(remaining),
                "median_price": median,
                "max_price": max(remaining),
            }
            return {
                "listings": len(prices),
                "kept": len(remaining),
                "rounds": iterations,
                **stats,
            }
        remaining, iterations = inliers, iterations + 1


def test_price_model_scales_with_service_cardinality(spark, folder):
    num_services = 3 * 2**17
    price_expr = f"exp(6 + hash(n % {num_services}) / 4e9 + hash(n) / 4e10)"
    listings_df = make_bulk_listings(
        spark,
        3 * num_services,
        operator_name="'Rival'",
        bus_type=f"string(n % {num_services})",
        weighted_average_price=price_expr,
    )
    train_price_model(listings_df.where(f"n > {num_services}"), folder)
    predictions_pdf = predict_prices(folder, listings_df.where("n <= 5000")).toPandas()
    baseline_error = (
        (predictions_pdf.actual_price.median() / predictions_pdf.actual_price - 1)
        .abs()
        .median()
    )
    assert (
        predictions_pdf.predicted_price / predictions_pdf.actual_price - 1
    ).abs().median() < 0.5 * baseline_error


@pytest.mark.parametrize("levels", [[0.1, 0.1, 0.1], [0.1, 0.1, None, 0.7]])
def test_one_cluster_per_distinct_point_when_fewer_than_k(spark, levels):
    rows = [
        (f"operator {n}", level, 0.1, None, None, 1.0) for n, level in enumerate(levels)
    ]
    schema = ", ".join(
        [
            "operator_name string",
            *(f"{feature} double" for feature in STRATEGY_FEATURES),
        ]
    )
    clusters = collect_rows(cluster_operators(create_literal_df(spark, rows, schema)))
    assert {row["cluster_id"] for row in clusters} == set(range(len(set(levels))))
    assert [row["centre_distance"] for row in clusters] == pytest.approx(
        [0] * len(levels)
    )


def test_reseeds_empty_cluster(spark):
    points_df = create_literal_df(
        spark, [([x],) for x in (0.0, 1.0, 10.0, 11.0)], "point array<double>"
    )
    centroids, sizes = refine_clusters(points_df, [[5.0], [99.0]], wanted=2)
    assert sorted(centroids) == [[0.5], [10.5]] and sizes == [2, 2]


def test_trial_based_recommendations_increase_held_out_revenue(spark):
    def simulate_demand(is_weekend, price_change):
        """Return synthetic demand that is price-inelastic on weekends and elastic on weekdays."""
        return 0.35 * (1 + price_change) ** np.where(is_weekend, -0.3, -2.0)

    trips = [
        row | {"doj": day(20 + n % 2), "route_number": str(n)}
        for n in range(400)
        for row in (ours(price=900 if n % 4 < 2 else 500, listing_id=-n), *rivals(700))
    ]
    sample_binomial = np.random.default_rng(0).binomial
    trial_rows = (
        {
            "listing_id": -n,
            "lot_id": 100 * n + c,
            "change_pct": c,
            "fare": 1.0,
            "seats_offered": 10,
        }
        | {"seats_sold": int(sample_binomial(10, simulate_demand(n % 2, c / 100)))}
        for n in range(300)
        for c in (-30, -15, 0, 15, 30)
    )
    scored_df = materialize(score_listings(history(spark, trips)))
    response_model = fit_response(make_df(spark, "fare_trials", trial_rows), scored_df)

    def compute_revenue_lift(model) -> np.ndarray:
        fares_pdf = recommend_fares(
            scored_df.where("listing_id <= -300"), model
        ).toPandas()
        assert set(fares_pdf.basis) == {"trials" if model else "market"}
        is_weekend = fares_pdf.listing_id % 2
        price_change = fares_pdf.recommended_price / fares_pdf.own_price - 1
        return (1 + price_change) * simulate_demand(
            is_weekend, price_change
        ) / simulate_demand(is_weekend, 0) - 1

    assert (
        compute_revenue_lift(response_model).min()
        > 0.1
        > compute_revenue_lift(None).mean()
    )
