"""Risk models built on quote history: asset clustering and monthly volatility forecasts."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyweave.errors import FailedCheck
from tallyweave.functions.dates import date_literal, month_start
from tallyweave.functions.numbers import finite_or_null
from tallyweave.operators.bounded import materialise
from tallyweave.operators.joins import lookup_join
from tallyweave.operators.ranking import rank_in_groups
from tallyweave.plans.market.assets import ASSET_KEY
from tallyweave.plans.market.gold import with_returns
from tallyweave.scratch import materialize

FEATURE_COLUMNS = ("mean_return", "volatility")
MOST_STARTS = 10
# Centroids have converged when they move less than this fraction of the within-cluster spread.
CONVERGENCE_TOLERANCE = 0.02
CONVERGED_COST_RATIO = 0.97
MIN_ASSETS_FOR_BANDS = 100

# Forecast parameter grid: last month's weight relative to each older month, and a scale factor.
RECENT_WEIGHTS = (1.0, 1.25, 1.5, 2.0, 3.0, 5.0, 10.0, 1000.0)
SCALE_FACTORS = (0.9, 0.925, 0.95, 0.975, 1.0, 1.025, 1.05)
DEFAULT_FORECAST_PARAMS = (2.0, 1.0)
# Candidate strengths for shrinking half-month volatility towards the asset class's geometric mean.
SHRINKAGE_GRID = tuple(step / 20 for step in range(1, 20))


def cluster_assets_by_risk(
    quotes: DataFrame, k: int = 5, min_returns: int = 20
) -> DataFrame:
    """Cluster assets with k-means on their standardised mean return and volatility.

    Clusters are numbered in ascending order of volatility.
    """
    assets = materialize(
        with_returns(quotes)
        .groupBy(*ASSET_KEY)
        .agg(
            F.avg("daily_return").alias("mean_return"),
            F.stddev("daily_return").alias("volatility"),
            F.count("daily_return").alias("n"),
        )
        .filter(F.col("n") >= min_returns)
        .drop("n")
    )
    feature_stats = assets.agg(
        F.count_distinct(*FEATURE_COLUMNS).alias("n_points"),
        *(
            F.struct(F.avg(finite_or_null(name)), F.stddev(finite_or_null(name))).alias(
                name
            )
            for name in FEATURE_COLUMNS
        ),
    ).first()
    if feature_stats.n_points < 2:
        return assets.withColumn("cluster_no", F.lit(0))

    def standardise(name: str) -> Column:
        mean, stddev = feature_stats[name]
        return F.coalesce(
            finite_or_null((F.col(name) - mean) / (stddev or 1.0)), F.lit(0.0)
        )

    points = assets.withColumns(dict(zip("xy", map(standardise, FEATURE_COLUMNS))))
    points = points.withColumn("features", array_to_vector(F.array("x", "y")))
    model = _fit_clusters(points, min(k, feature_stats.n_points))
    volatilities = [centroid[1] for centroid in model.clusterCenters()]
    ids_by_volatility = sorted(range(len(volatilities)), key=volatilities.__getitem__)
    cluster_no = (
        F.array_position(F.lit(ids_by_volatility), F.col("prediction")).cast("int") - 1
    )
    return model.transform(points).select(
        *assets.columns, cluster_no.alias("cluster_no")
    )


def _fit_clusters(points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, restarting until it produces ``k`` non-empty, converged clusters.

    With enough assets, the sum of squared errors (SSE) must not exceed a baseline of equal-sized
    volatility bands. If outliers compress the other assets so much that the tolerance is too
    coarse, restart with a tighter one. Raise ``FailedCheck`` if no attempt succeeds.
    """
    ranked = rank_in_groups(
        points.select("x", "y", *ASSET_KEY), [], ["y", *ASSET_KEY], "place", size="n"
    )
    bands = _collect_cluster_stats(ranked, F.expr(f"(place - 1) * {k} div n"))
    n_assets = sum(band.n for band in bands)
    baseline_sse = sum(band.scatter for band in bands)
    tolerance = CONVERGENCE_TOLERANCE / 4
    for seed in range(MOST_STARTS):
        kmeans = KMeans(
            k=k, seed=seed, initSteps=2 + seed, maxIter=100 << seed, tol=tolerance
        )
        model = kmeans.fit(points)
        predictions = model.transform(points)
        clusters = _collect_cluster_stats(predictions, F.col("prediction"))
        sse = sum(cluster.scatter for cluster in clusters)
        rms_distance = math.sqrt(sse / n_assets)
        meets_baseline = n_assets < MIN_ASSETS_FOR_BANDS or sse <= baseline_sse * (
            1 + 1e-9
        )
        if tolerance > CONVERGENCE_TOLERANCE * rms_distance > 0:
            tolerance = CONVERGENCE_TOLERANCE * rms_distance / 4
        elif (
            len(clusters) == k
            and meets_baseline
            and _share_at_home(predictions, clusters) >= CONVERGED_COST_RATIO
        ):
            return model
    raise FailedCheck(f"{MOST_STARTS} starts of k-means gave no {k} settled clusters")


def _collect_cluster_stats(points: DataFrame, label: Column) -> list[Row]:
    """Collect each cluster's point count, centroid and sum of squared errors, sorted by label."""
    agg_exprs = [
        "count(*) n",
        "avg(x) x",
        "avg(y) y",
        "count(*) * (var_pop(x) + var_pop(y)) scatter",
    ]
    return sorted(points.groupBy(label).agg(*map(F.expr, agg_exprs)).collect())


def _share_at_home(predictions: DataFrame, clusters: list[Row]) -> float:
    """Return the fraction of points that are nearest to the centroid of their assigned cluster."""
    distances = F.array(
        *(
            F.hypot(F.col("x") - centroid.x, F.col("y") - centroid.y)
            for centroid in clusters
        )
    )
    is_nearest = F.get(distances, "prediction") <= F.array_min(distances)
    return predictions.agg(F.avg(is_nearest.cast("int"))).first()[0]


def forecast_volatility(quotes: DataFrame, min_returns: int = 10) -> DataFrame:
    """Forecast each asset's volatility in the latest month from the months before it.

    Monthly volatility is noisy and reverts to the asset's long-run mean. The forecast is therefore
    a weighted mean of the previous month and all earlier ones, shrunk towards the asset class's
    geometric mean and multiplied by a scale factor. Shorter histories get more shrinkage.
    Shrinkage is fitted by predicting each half of the previous month from the other, so one month
    of history is enough. The weight and scale factor minimise the mean absolute error (MAE) across
    all assets in the earlier months.
    """

    def compute_volatility(returns: Column, min_count: int) -> Column:
        return F.when(F.count(returns) >= min_count, finite_or_null(F.stddev(returns)))

    returns = F.col("daily_return")
    is_first_half = F.day("quote_date") <= 15
    monthly_stats = (
        with_returns(quotes)
        .groupBy(*ASSET_KEY, month_start("quote_date").alias("month"))
        .agg(
            compute_volatility(returns, min_returns).alias("actual"),
            compute_volatility(F.when(is_first_half, returns), min_returns // 2).alias(
                "early"
            ),
            compute_volatility(F.when(~is_first_half, returns), min_returns // 2).alias(
                "late"
            ),
        )
    )
    asset_window = Window.partitionBy(*ASSET_KEY).orderBy("month")
    older_window = asset_window.rowsBetween(Window.unboundedPreceding, -2)
    is_consecutive = F.add_months(F.lag("month").over(asset_window), 1) == F.col(
        "month"
    )
    monthly_stats = materialize(
        monthly_stats.withColumns(
            {
                "previous": F.when(is_consecutive, F.lag("actual").over(asset_window)),
                "older_sum": F.coalesce(F.sum("actual").over(older_window), F.lit(0.0)),
                "older_count": F.count("actual").over(older_window),
            }
        )
    )
    target_month = date_literal(monthly_stats.agg(F.max("month")).first()[0])
    # ln(0) is null, so assets with a constant price do not lower the geometric mean.
    geometric_mean = F.coalesce(F.exp(F.avg(F.ln("actual"))), F.lit(0.0)).alias("level")
    join_keys = ["asset_class", "month"]
    class_means = materialise(monthly_stats.groupBy(*join_keys).agg(geometric_mean))
    previous_month = monthly_stats.filter(F.add_months("month", 1) == target_month)
    shrinkage = _fit_shrinkage(lookup_join(previous_month, class_means, join_keys))

    lagged_means = class_means.withColumn("month", F.add_months("month", 1))
    samples = lookup_join(
        monthly_stats.dropna(subset=["previous", "actual"]), lagged_means, join_keys
    )
    n_half_months = 2 * (1 + F.col("older_count"))
    samples = samples.withColumn(
        "pull", shrinkage / (shrinkage + n_half_months * (1 - shrinkage))
    )
    weight, factor = map(
        F.lit, _fit_forecast(samples.filter(F.col("month") < target_month))
    )
    return samples.filter(F.col("month") == target_month).select(
        *ASSET_KEY, "previous", "actual", _forecast(weight, factor).alias("predicted")
    )


def _apply_shrinkage(volatility: Column, shrinkage: Column) -> Column:
    return F.pow(volatility, 1 - shrinkage) * F.pow("level", shrinkage)


def _fit_shrinkage(previous_month: DataFrame) -> float:
    """Return the shrinkage with the lowest MAE when each half of the month predicts the other."""
    first_half = F.col("early")
    second_half = F.col("late")
    shrinkage = F.col("pull")
    abs_error = F.abs(_apply_shrinkage(first_half, shrinkage) - second_half) + F.abs(
        _apply_shrinkage(second_half, shrinkage) - first_half
    )
    candidates = previous_month.withColumn(
        "pull", F.explode(F.lit(list(SHRINKAGE_GRID)))
    )
    best = (
        candidates.groupBy(shrinkage)
        .agg(F.avg(abs_error).alias("error"))
        .orderBy("error", shrinkage)
        .first()
    )
    return best.pull if best else SHRINKAGE_GRID[0]


def _fit_forecast(training_df: DataFrame) -> tuple[float, float]:
    """Grid-search weights and scale factors in one pass and return the pair with the lowest MAE."""
    weight, factor = F.col("weight"), F.col("factor")
    errors = (
        training_df.withColumn("weight", F.explode(F.lit(list(RECENT_WEIGHTS))))
        .withColumn("factor", F.explode(F.lit(list(SCALE_FACTORS))))
        .groupBy(weight, factor)
        .agg(F.avg(F.abs(_forecast(weight, factor) - F.col("actual"))).alias("error"))
    )
    best = errors.orderBy("error", weight, factor).first()
    return (best.weight, best.factor) if best else DEFAULT_FORECAST_PARAMS


def _forecast(weight: Column, factor: Column) -> Column:
    weighted_sum = weight * F.col("previous") + F.col("older_sum")
    return factor * _apply_shrinkage(
        weighted_sum / (weight + F.col("older_count")), F.col("pull")
    )
