"""Model competitor prices to estimate a market price even for listings without peers.

Log price is a sum of effects, fitted from coarsest to finest. Each effect is a lookup table of
shrunken mean residuals from the preceding effects. Model size therefore grows with the routes,
operators and services in the training data, and unseen values contribute no effect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, log, xxhash64

from farefence.operators.relational import alias_columns
from farefence.operators.skew import join_lookup
from farefence.schema import PRICE
from farefence.sources.outputs import OutputFolder
from farefence.sources.workspace import materialize, scratch_scope

# Grouping expressions for each effect. None of them depends on a fare.
EFFECTS = {
    "overall": ("0",),
    "route": ("route_number",),
    "coach": ("bus_category", "rating_band"),
    "route_coach": ("route_number", "bus_category"),
    "weekday": ("weekday(doj)",),
    "demand": ("dtd_bucket", "floor(occupancy_pct * 5)"),
    "operator": ("operator_name",),
    "service": ("route_number", "operator_name", "departure_time", "bus_type"),
    "operator_habit": ("operator_name", "day_type", "days_to_departure <= 7"),
}

# These two set the base price. Later effects clip log residuals to limit the impact of bad scrapes.
_LEVELS = ("overall", "route")
_MAX_RESIDUAL = 0.7
# Pseudo-count that shrinks every mean except the overall one toward zero.
_SHRINKAGE = 1


def _build_effect_keys() -> dict[str, Column]:
    return {
        name: xxhash64(*map(expr, key_exprs)) for name, key_exprs in EFFECTS.items()
    }


def _with_effect(df: DataFrame, name: str, effect_df: DataFrame) -> DataFrame:
    """Add an effect to the ``fitted`` log price, which stays null until an effect matches."""
    joined = join_lookup(df, effect_df, [name], spread_by=["listing_id"], how="left")
    fitted = expr("coalesce(fitted + effect, fitted, effect)")
    return joined.withColumn("fitted", fitted).drop(name, "effect")


def train_price_model(features_df: DataFrame, folder: OutputFolder) -> None:
    """Fit on competitor listings with positive prices; write one table per effect to ``folder``."""
    train_df = features_df.filter(f"NOT is_own AND {PRICE} > 0").select(
        "listing_id",
        log(PRICE).alias("y"),
        expr("double(NULL) AS fitted"),
        *alias_columns(_build_effect_keys()),
    )
    with scratch_scope(folder.spark):
        for name in EFFECTS:
            train_df = materialize(train_df)
            residual = "y - coalesce(fitted, 0)"
            if name not in _LEVELS:
                residual = (
                    f"least(greatest({residual}, -{_MAX_RESIDUAL}), {_MAX_RESIDUAL})"
                )
            mean = f"sum({residual}) / (count(*) + {_SHRINKAGE * (name != 'overall')}) AS effect"
            effect_df = folder.write_table(
                f"effect_{name}", train_df.groupBy(name).agg(expr(mean))
            )
            train_df = _with_effect(train_df, name, effect_df)


def predict_prices(folder: OutputFolder, features_df: DataFrame) -> DataFrame:
    """Predict listing prices with the model in ``folder``; null if its training set was empty."""
    df = features_df.select(
        "listing_id",
        "is_own",
        PRICE,
        expr("double(NULL) AS fitted"),
        *alias_columns(_build_effect_keys()),
    )
    for name in EFFECTS:
        df = _with_effect(df, name, folder.read_table(f"effect_{name}"))
    return df.selectExpr(
        "listing_id",
        "is_own",
        f"{PRICE} AS actual_price",
        "exp(fitted) AS predicted_price",
    )
