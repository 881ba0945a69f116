"""Arrival delays forecast at take-off, from a regression learnt on earlier years."""

from __future__ import annotations

import sys

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.plans.flights import flight_lines
from cairn.session import work_dir
from cairn.sources import flights as fl
from cairn.sources.lines import split_every_comma

# What is known at take-off: 0-based fields of numbers, and of names, whose values
# share a fixed number of places in the model however many there are.
KNOWN_NUMBERS = {"scheduled_minutes": 12, "taxi_out": 20}
KNOWN_NAMES = {"month": 1, "weekday": 3, "carrier": 8, "origin": 16, "dest": 17}
NAME_PLACES = 256


def departed_flights(lines: DataFrame) -> DataFrame:
    """Valid flights with both delays, and what was known of them at take-off.
    A missing or unreadable number is 0, a missing name the empty one."""
    parsed = fl.parse_flight_lines(lines).where("reason IS NULL AND arr_delay IS NOT NULL AND dep_delay IS NOT NULL")
    field = lambda i: F.get(split_every_comma(F.col("line")), F.lit(i))
    return parsed.select(
        "line_id",
        "year",
        "arr_delay",
        F.col("dep_delay").cast("double").alias("dep_delay"),
        F.coalesce(F.col("distance").cast("double"), F.lit(0.0)).alias("distance"),
        *[F.coalesce(field(i).try_cast("int").cast("double"), F.lit(0.0)).alias(name) for name, i in KNOWN_NUMBERS.items()],
        *[F.coalesce(field(i), F.lit("")).alias(name) for name, i in KNOWN_NAMES.items()],
    )


def learn_arrival_delay(flights: DataFrame) -> PipelineModel:
    """A linear model of ``arr_delay`` over what :func:`departed_flights` knows."""
    names = FeatureHasher(inputCols=list(KNOWN_NAMES), outputCol="names", numFeatures=NAME_PLACES)
    known = VectorAssembler(inputCols=["dep_delay", "distance", *KNOWN_NUMBERS, "names"], outputCol="known")
    model = LinearRegression(featuresCol="known", labelCol="arr_delay", predictionCol="predicted", regParam=0.01)
    return Pipeline(stages=[names, known, model]).fit(flights)


def forecast_error(scored: DataFrame, guess: float) -> tuple[float, float]:
    """Mean distance in minutes of ``predicted``, and of always guessing ``guess``, from ``arr_delay``."""
    off = lambda value: F.avg(F.abs(value - F.col("arr_delay")))
    return tuple(scored.agg(off(F.col("predicted")), off(F.lit(guess))).first())


def flight_arrival_forecast(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Forecasts for the flights of the last year from a model of all earlier ones.

    The model is saved to ``model_path`` (a new folder), from where
    ``PipelineModel.load`` scores later flights, and its error on the last year is
    printed to standard error.  With a single year there is nothing to learn from,
    and there are no rows.
    """
    path = model_path or work_dir(spark, "arrival-model")
    flights = departed_flights(flight_lines(spark, data_dir))
    last = flights.agg(F.max("year")).first()[0]
    earlier = flights.where(F.col("year") < F.lit(last))
    mean = earlier.agg(F.avg("arr_delay")).first()[0]
    if mean is None:
        return flights.select("line_id", "arr_delay", F.lit(0.0).alias("predicted")).where("false")
    learn_arrival_delay(earlier).write().save(path)
    scored = PipelineModel.load(path).transform(flights.where(F.col("year") == F.lit(last)))
    error, of_mean = forecast_error(scored, mean)
    print(f"arrival forecast for {last}: {error:.1f} minutes off on average, against {of_mean:.1f} for the mean delay", file=sys.stderr)
    return scored.select("line_id", "arr_delay", "predicted")
