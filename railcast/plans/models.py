"""Models: a disruption classifier from prior forecasts, and weather regimes of point-days.

Both are MLlib pipelines over DataFrames built by the other jobs, so training and scoring run
on the cluster. Features come only from what was known before the predicted hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.operators.asof import asof_lookup

FORECAST_FEATURES = ("precipitation_mm", "temperature_c", "wind_speed_kmh", "visibility_m", "cloud_cover_pct")


def disruption_examples(status: DataFrame, lines: DataFrame) -> DataFrame:
    """One example per line with a forecast point and UTC hour holding any of its status rows;
    label = any of those rows disrupted."""
    mapped = lines.where(F.col("point_id").isNotNull()).select("line_id", "point_id")
    return (
        status.where(F.col("ingested_at").isNotNull())
        .join(mapped, "line_id")
        .groupBy("line_id", "point_id", F.date_trunc("hour", "ingested_at").alias("hour"))
        .agg(
            F.max("is_disrupted").alias("label"),
            F.min("mode_name").alias("mode_name"),
            F.min("network_id").alias("network_id"),
        )
    )


def prior_forecasts(weather_utc: DataFrame) -> DataFrame:
    """Forecast values per point, UTC hour and forecast time (one row per forecast time)."""
    packed = F.max(F.struct(*[F.col(c).alias(c) for c in FORECAST_FEATURES], F.col("weather_code").alias("weather_code")))
    return (
        weather_utc.where(F.col("ingested_at").isNotNull())
        .groupBy("point_id", F.col("observation_utc").alias("hour"), "ingested_at")
        .agg(packed.alias("_f"))
        .select("point_id", "hour", "ingested_at", F.struct(F.col("ingested_at").alias("at"), "_f.*").alias("fc"))
    )


def example_features(examples: DataFrame, weather_utc: DataFrame) -> DataFrame:
    """Attach to each example the newest forecast of its point and hour issued strictly before
    the hour begins, with its lead time and calendar fields of the hour."""
    joined = asof_lookup(examples, prior_forecasts(weather_utc), ["point_id", "hour"], "hour", "ingested_at", "fc", strict=True)
    lead = (F.unix_seconds("hour") - F.unix_seconds(F.col("fc.at"))) / F.lit(3600.0)
    cols = {c: F.coalesce(F.col(f"fc.{c}").cast("double"), F.lit(0.0)) for c in FORECAST_FEATURES}
    return joined.select(
        "line_id", "hour", "label", "mode_name", F.col("network_id").cast("string").alias("network"),
        *[v.alias(k) for k, v in cols.items()],
        F.coalesce(F.col("fc.weather_code").cast("double"), F.lit(-1.0)).alias("weather_code"),
        F.col("fc.at").isNotNull().cast("double").alias("has_forecast"),
        F.coalesce(lead, F.lit(-1.0)).alias("lead_hours"),
        F.hour("hour").cast("double").alias("hour_of_day"),
        F.dayofweek("hour").cast("double").alias("day_of_week"),
        F.col("label").cast("double").alias("target"),
    )


def default_cutoff(examples: DataFrame) -> dt.datetime:
    """The start of the last seventh of the span of example hours (an hour)."""
    row = examples.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    cut = lo + (hi - lo) * 6 / 7
    return cut.replace(minute=0, second=0, microsecond=0)


def _classifier_pipeline() -> Pipeline:
    numeric = [*FORECAST_FEATURES, "weather_code", "has_forecast", "lead_hours", "hour_of_day", "day_of_week"]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=["mode_name", "network"], outputCols=["mode_ix", "network_ix"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["mode_ix", "network_ix"], outputCols=["mode_vec", "network_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*numeric, "mode_vec", "network_vec"], outputCol="features", handleInvalid="keep"),
            GBTClassifier(labelCol="target", featuresCol="features", maxIter=40, maxDepth=4, seed=7),
        ]
    )


def in_even_tasks(rows: DataFrame, keys, at_most: int = 25_000) -> DataFrame:
    """``rows``, dealt anew by ``keys`` if a task holds over ``at_most`` of them; a task then has about that many.

    Training keeps a task's examples in memory and reads them again for each level of each tree.
    """
    per_task = rows.groupBy(F.spark_partition_id().alias("task")).count()
    total, most = per_task.agg(F.sum("count"), F.max("count")).first()
    if (most or 0) <= at_most:
        return rows
    return rows.repartition(-(-total // at_most), *keys).checkpoint()


def train_and_score(features: DataFrame, cutoff: dt.datetime | None, model_path: str) -> DataFrame:
    """Train on examples before ``cutoff``, save the fitted pipeline to ``model_path`` and
    score every example from the cutoff on."""
    features = in_even_tasks(features, ["line_id", "hour"])
    cut = cutoff or default_cutoff(features)
    cut_lit = F.lit(cut).cast("timestamp")
    model = _classifier_pipeline().fit(features.where(F.col("hour") < cut_lit))
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(features.where(F.col("hour") >= cut_lit))
    return scored.select("line_id", "hour", "label", vector_to_array("probability")[1].alias("score"))


REGIME_FEATURES = ("total_precipitation_mm", "max_wind_speed_kmh", "mean_temperature_c", "heavy_rain_hours")


def weather_regimes(daily: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster point-days (daily summaries of the newest forecasts) into ``k`` regimes.

    Regimes are named from their centres: the wettest is ``wet``, the windiest of the rest
    ``windy``, the driest of the rest ``dry``; any other is ``mixed``.
    """
    days = daily.select("point_id", "local_date", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in REGIME_FEATURES])
    days = days.checkpoint()  # scaling, clustering, naming and the result each read the days, which come from every forecast
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(REGIME_FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(days)
    clustered = model.transform(days)
    centres = clustered.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in REGIME_FEATURES]).collect()
    names: dict[int, str] = {}
    remaining = {r["cluster"]: r for r in centres}
    for name, field, pick in (
        ("wet", "total_precipitation_mm", max),
        ("windy", "max_wind_speed_kmh", max),
        ("dry", "total_precipitation_mm", min),
    ):
        if remaining:
            chosen = pick(remaining.values(), key=lambda r: r[field])
            names[chosen["cluster"]] = name
            del remaining[chosen["cluster"]]
    regime = F.coalesce(
        F.element_at(F.create_map(*[x for c, n in names.items() for x in (F.lit(c), F.lit(n))]), F.col("cluster")),
        F.lit("mixed"),
    ) if names else F.lit("mixed")
    return clustered.select("point_id", "local_date", F.col("cluster").cast("int").alias("cluster"), regime.alias("regime"), *REGIME_FEATURES)
