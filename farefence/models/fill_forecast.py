"""Predict weeks ahead whether a trip will have high occupancy near departure."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct, when

from farefence.analyses.trips import Trips
from farefence.config import DEFAULTS, PricingConfig
from farefence.schema import SNAPSHOT, TRIP_KEY

EARLY_BEYOND_DAYS = 14
LATE_WITHIN_DAYS = 7

# Feature names mapped to SQL expressions over a trip's early observation.
FILL_FEATURES = {
    "sold": "occupancy_pct",
    "sold_squared": "occupancy_pct * occupancy_pct",
    "log_days": "ln(least(days_to_departure, 365))",
    "sold_by_days": "occupancy_pct * ln(least(days_to_departure, 365))",
    "weekend": "double(day_type = 'Weekend')",
    "quality": "least(greatest(coalesce(bus_score, 4), 1), 5)",
}


def label_trips(featured: DataFrame, config: PricingConfig = DEFAULTS) -> DataFrame:
    """Build labelled examples from trips with both an early and a late observation.

    Features come from the latest early observation and the ``filled`` label from the latest late one.
    """
    input_columns = ["occupancy_pct", "days_to_departure", "day_type", "bus_score"]
    observations = Trips.of(featured, input_columns).observations.filter(
        "occupancy_pct IS NOT NULL"
    )
    days = col("days_to_departure")
    snapshot = col(SNAPSHOT)
    early_values = max_by(
        struct("listing_id", *input_columns), when(days > EARLY_BEYOND_DAYS, snapshot)
    )
    late_occupancy = max_by(
        "occupancy_pct", when(days.between(0, LATE_WITHIN_DAYS), snapshot)
    )
    return (
        observations.groupBy(*TRIP_KEY)
        .agg(
            early_values.alias("early"),
            (late_occupancy > config.occupancy_high).alias("filled"),
        )
        .filter("early IS NOT NULL AND filled IS NOT NULL")
        .select("doj", "filled", "early.*")
        .withColumns({name: expr(sql) for name, sql in FILL_FEATURES.items()})
        .drop(*input_columns)
    )


def train_fill_model(trips: DataFrame) -> PipelineModel:
    """Fit a logistic regression to labelled trips. Empty input returns a model with no stages."""
    if trips.isEmpty():
        return PipelineModel([])
    stages = [
        VectorAssembler(inputCols=list(FILL_FEATURES), outputCol="features"),
        LogisticRegression(regParam=1e-4, maxIter=50, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(
        trips.withColumn("label", col("filled").cast("double"))
    )


def predict_filling(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Predict each trip's ``fill_probability``, defaulting to 0.5 for an untrained model."""
    probability = vector_to_array(col("probability"))[1] if model.stages else lit(0.5)
    return model.transform(trips).select(
        "listing_id", "filled", probability.alias("fill_probability")
    )
