"""Exact medians over many overlapping ranges, without a range join.

Points are ranked by value within each group. The rank of each range's median is then found digit
by digit, as in a wavelet tree: prefix sums along ``x`` count the points in range for each possible
next digit. Each iteration sorts the points and range endpoints once, and the number of iterations
is logarithmic in the size of the largest group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, coalesce, col, expr, lit, xxhash64

from farefence.operators.ordering import rank_within_groups, with_running_totals
from farefence.operators.quantiles import interpolate
from farefence.operators.skew import find_hot_keys
from farefence.sources.workspace import materialize

_BASE = 16


def range_medians(points: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute the ``total`` weight and ``median`` of each non-empty range.

    ``points`` has one row per ``group``, ``x`` and ``value``, with a ``weight``. ``ranges`` has one
    row per ``group`` and ``name``, with inclusive ``low`` and ``high`` bounds on ``x``.
    """
    points = materialize(points)
    hot_keys = find_hot_keys(points, ["group"])
    ranked = rank_within_groups(points, ["group"], ["value", "x"], "rank", hot_keys)
    ranked = materialize(ranked.withColumn("rank", col("rank") - 1))
    max_rank = ranked.agg(F.max("rank")).first()[0] or 0
    span = _BASE
    while span <= max_rank:
        span *= _BASE

    # Run two searches per range, for the lower and the upper median.
    searches = ranges.selectExpr(
        "*",
        "explode(array(0, 1)) AS side",
        "0L AS node",
        "0L AS passed",
        "bigint(NULL) AS total",
    )
    while span := span // _BASE:
        searches = _descend_tree(searches, ranked, span)
    median_points = searches.join(
        ranked.withColumnRenamed("rank", "node"), ["group", "node"]
    )
    median = interpolate(F.min("value"), F.max("value"), lit(0.5))
    return median_points.groupBy("group", "name", "total").agg(median.alias("median"))


def _descend_tree(searches: DataFrame, ranked: DataFrame, span: int) -> DataFrame:
    """Advance each search to the child node containing its target. A child covers ``span`` ranks."""
    search_fields = "name, low, high, side, passed, total"
    endpoints_sql = (
        "inline(array(struct(low AS x, -1 AS sign), struct(high AS x, 1 AS sign)))"
    )
    digit_exprs = (
        f"rank DIV {span * _BASE} AS node",
        f"rank DIV {span} % {_BASE} AS digit",
    )
    events = materialize(
        ranked.selectExpr(
            "group", "x", "0 AS sign", "weight", "rank", *digit_exprs
        ).unionByName(
            searches.selectExpr(
                "group", "node", f"struct({search_fields}) AS search", endpoints_sql
            ),
            allowMissingColumns=True,
        )
    )
    node_keys = ["group", "node"]
    digit_weights = {
        f"digit{d}": expr(f"if(digit = {d}, weight, 0)") for d in range(_BASE)
    }
    order = ["x", "sign", xxhash64("search", "rank")]
    running_totals = with_running_totals(
        events, node_keys, order, digit_weights, find_hot_keys(events, node_keys)
    )
    weights_in_range = array(
        *(expr(f"sum(sign * running_{name})") for name in digit_weights)
    )
    prefix_sum_sql = "aggregate(slice(inside, 1, d + 1), passed, (a, b) -> a + b)"
    return (
        running_totals.filter("sign <> 0")
        .groupBy(*node_keys, "search")
        .agg(weights_in_range.alias("inside"))
        .select(*node_keys, "search.*", "inside")
        .withColumn("up_to", expr(f"transform(inside, (n, d) -> {prefix_sum_sql})"))
        .withColumn("total", coalesce("total", array_max("up_to")))
        .filter("total > 0")
        .withColumn(
            "digit", expr("size(filter(up_to, n -> n <= (total - 1 + side) DIV 2))")
        )
        .withColumn("passed", expr("coalesce(get(up_to, digit - 1), passed)"))
        .withColumn("node", expr(f"node * {_BASE} + digit"))
        .drop("inside", "up_to", "digit")
    )
