"""A model of the kilos a plot delivers on a harvest day, to correct the harvest forecast.

Each plot and harvest day with a confirmed forecast is one row. Its label is
the net kilos actually received of that plot's fruit with that harvest date;
its features are the forecast crates, the plot's variety and the day of the
season. A linear model with a ridge penalty is fitted with Spark ML, whose
training is a distributed aggregation.

Harvest days whose day of the month is divisible by five are held out: the
model never sees their kilos, so they show how well it predicts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packline.config import FORECAST_VERSION_LABELS, SEASON_START
from packline.plans.common import batch_attributes_of, dim
from packline.plans.forecast import forecast_lines
from packline.session import materialize
from packline.sources import Tables

KEY = ["plot_id", "harvest_date"]
HELD_OUT_EVERY = 5
# The penalty weighs as much as this many rows, so it fades as rows are added.
PRIOR_ROWS = 15


def forecast_crates(form_answers: DataFrame, plots: DataFrame) -> DataFrame:
    """Confirmed forecast crates per plot and harvest day."""
    lines = forecast_lines(form_answers, plots).filter((F.col("version_label") == FORECAST_VERSION_LABELS[2]) & F.col("harvest_date").isNotNull())
    return lines.groupBy(*KEY).agg(F.sum("crates").cast("bigint").alias("forecast_crates"))


def received_kilos(receptions: DataFrame, batches: DataFrame) -> DataFrame:
    """Net kilos received per (plot, harvest day of the batch); each reception line once."""
    harvest = batch_attributes_of(batches.select("batch_id", "attrs")).filter(F.col("harvest_date").isNotNull())
    return (
        receptions.dropDuplicates(["reception_line_id"])
        .join(harvest.select("batch_id", "harvest_date"), "batch_id")
        .groupBy(*KEY)
        .agg(F.sum("net_kg").cast("decimal(22,3)").alias("received_kg"))
    )


def plot_days(form_answers, receptions, batches, plots, season_start: dt.date = SEASON_START) -> DataFrame:
    """One row per plot and harvest day with a confirmed forecast: features, kilos received and whether it is held out."""
    day = F.datediff("harvest_date", F.lit(season_start)).cast("double")
    return (
        forecast_crates(form_answers, plots)
        .join(received_kilos(receptions, batches), KEY, "left")
        .join(dim(plots.select("plot_id", "variety")), "plot_id", "left")
        .select(
            *KEY,
            "forecast_crates",
            "received_kg",
            (F.dayofmonth("harvest_date") % HELD_OUT_EVERY == 0).alias("held_out"),
            F.coalesce("variety", F.lit("?")).alias("variety"),
            day.alias("season_day"),
            (day * day).alias("season_day_squared"),
        )
    )


def fit_kilos_model(frame: DataFrame) -> PipelineModel | None:
    """Learns from the rows of ``plot_days`` that are not held out and have kilos; None if there are none."""
    learn = frame.filter(~F.col("held_out") & F.col("received_kg").isNotNull()).withColumn("label", F.col("received_kg").cast("double"))
    rows, spread = learn.agg(F.count(F.lit(1)), F.stddev_pop("label")).first()
    if not rows:
        return None
    # Spark divides the penalty by the label's spread, so it is given in those units.
    penalty = PRIOR_ROWS / rows * spread
    index = StringIndexer(inputCol="variety", outputCol="variety_index", handleInvalid="keep")
    encode = OneHotEncoder(inputCol="variety_index", outputCol="variety_vector", handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["forecast_crates", "season_day", "season_day_squared", "variety_vector"], outputCol="features")
    return Pipeline(stages=[index, encode, assemble, LinearRegression(regParam=penalty)]).fit(learn)


def predict_kilos(model: PipelineModel | None, frame: DataFrame) -> DataFrame:
    """Adds ``predicted_kg``, never negative; null without a model."""
    if model is None:
        predicted = frame.withColumn("predicted_kg", F.lit(None).cast("double"))
    else:
        predicted = model.transform(frame).withColumn("predicted_kg", F.greatest("prediction", F.lit(0.0)))
    return predicted.select(*KEY, "forecast_crates", "received_kg", "held_out", "predicted_kg")


def harvest_kilos_model(spark: SparkSession, root: str) -> DataFrame:
    """Kilos received and predicted per plot and harvest day with a confirmed forecast."""
    t = Tables(spark, root)
    # Written once to the shared folder: the fit and the predictions both read it.
    frame = materialize(plot_days(t.form_answers, t.receptions, t.batches, t.plots))
    return predict_kilos(fit_kilos_model(frame), frame)


def held_out_error(predictions: DataFrame) -> tuple[float, float]:
    """Root mean squared error on held-out rows: of the model, and of always predicting the learning rows' mean."""
    known = predictions.filter(F.col("received_kg").isNotNull())
    mean = known.filter(~F.col("held_out")).agg(F.avg(F.col("received_kg").cast("double"))).first()[0]
    errors = [F.sqrt(F.avg(F.pow(guess - F.col("received_kg"), 2))) for guess in (F.col("predicted_kg"), F.lit(mean))]
    return tuple(known.filter("held_out").agg(*errors).first())
