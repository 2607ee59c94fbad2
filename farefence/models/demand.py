"""Model how occupancy of our own listings varies with deviation from the market price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, covar_pop

from farefence.functions.numeric import round_for_comparison

MIN_LISTINGS_TO_FIT = 5
MAX_SQUARED_CORRELATION = 0.9999


def fit_occupancy(scored_df: DataFrame) -> DataFrame:
    """Fit a per-route OLS regression of occupancy on price deviation and days to departure.

    With two predictors the covariances give a closed-form solution, so one aggregation is enough.
    """
    required_cols = ["occupancy_pct", "price_deviation_pct", "dtd_bucket"]
    aliases = {
        "occupancy_pct": "y",
        "price_deviation_pct": "p",
        "days_to_departure": "d",
    }
    train_df = (
        scored_df.filter("own_price > 0")
        .dropna(subset=required_cols)
        .withColumnsRenamed(aliases)
    )
    covariance_pairs = ("pp", "dd", "pd", "py", "dy", "yy")
    moments = train_df.groupBy("route_number").agg(
        count("*").alias("listings"),
        *(F.expr(f"avg({name}) AS mean_{name}") for name in "ypd"),
        *(F.expr(f"min({name}) < max({name}) AS {name}_varies") for name in "ypd"),
        *(covar_pop(*pair).alias(pair) for pair in covariance_pairs),
    )
    is_solvable = (
        f"listings >= {MIN_LISTINGS_TO_FIT} AND p_varies AND d_varies"
        f" AND pd * pd <= {MAX_SQUARED_CORRELATION} * pp * dd"
    )
    determinant = f"if({is_solvable}, pp * dd - pd * pd, NULL)"
    slopes = moments.selectExpr(
        "*",
        f"try_divide(py * dd - dy * pd, {determinant}) AS per_p",
        f"try_divide(dy * pp - py * pd, {determinant}) AS per_d",
    )
    fit_exprs = {
        "base_occupancy": "mean_y - per_p * mean_p - per_d * mean_d",
        "deviation_slope": "per_p",
        "lead_time_slope": "per_d",
        "r_squared": "try_divide(per_p * py + per_d * dy, if(y_varies, yy, NULL))",
    }
    rounded = (
        round_for_comparison(F.expr(expr)).alias(name)
        for name, expr in fit_exprs.items()
    )
    return slopes.select("route_number", "listings", *rounded)
