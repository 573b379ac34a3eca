"""Calibration of fraud probabilities against the frauds that were observed."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmonitor.operators.modeling import split_step


def outcomes(sc: DataFrame) -> DataFrame:
    """Scored payments whose outcome is known."""
    return sc.filter(F.col("fraud_probability").isNotNull() & F.col("step").isNotNull() & F.col("isFraud").isNotNull())


def fit_calibration(known: DataFrame, share: float = 0.75) -> tuple[IsotonicRegressionModel, int] | None:
    """The rising function of the probability that fits the earliest ``share`` of outcomes best, and their last step.

    Payments are counted per probability first, so what is fitted grows with the number of different probabilities
    only. None without outcomes.
    """
    until = split_step(known, share)
    if until is None:
        return None
    points = known.filter(F.col("step") <= until).groupBy("fraud_probability").agg(
        F.avg(F.col("isFraud").cast("double")).alias("label"), F.count("*").cast("double").alias("weight")
    )
    settings = IsotonicRegression(featuresCol="fraud_probability", labelCol="label", weightCol="weight", predictionCol="calibrated_probability")
    return settings.fit(points), until


def calibrate(sc: DataFrame, model: IsotonicRegressionModel | None) -> DataFrame:
    """txn_id, fraud_probability and calibrated_probability (NULL without a ``model``) of every scored payment.

    Between the probabilities that the model has seen it is linear; beyond them it stays constant.
    """
    rows = sc.filter(F.col("fraud_probability").isNotNull()).select("txn_id", "fraud_probability")
    if model is None:
        return rows.withColumn("calibrated_probability", F.lit(None).cast("double"))
    return model.transform(rows)


def calibration_quality(known: DataFrame, model: IsotonicRegressionModel, until: int) -> dict:
    """Mean squared distance of both probabilities from the outcomes after ``until``."""
    later = model.transform(known.filter(F.col("step") > until))
    distance = lambda column: F.avg(F.pow(F.col(column) - F.col("isFraud"), 2))
    before, after = later.agg(distance("fraud_probability"), distance("calibrated_probability")).first()
    return {"fitted_through": until, "error_before": before, "error_after": after}
