"""Saving and loading the fitted fraud models as one bundle.

A bundle folder holds the MLlib random forest, the isolation-forest node
table (Parquet), and a JSON record with the scaler statistics, the feature
order, the amount cut-off and the range of anomaly scores. Everything needed to score new payments the
same way is in it, and every part is written with Spark, so the folder can
live on shared cluster storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmonitor.operators import features, isolation, modeling, scoring
from txmonitor.sources import sinks


@dataclass
class ModelBundle:
    forest: modeling.Forest
    isolation_nodes: DataFrame
    means: list[float]
    sds: list[float]
    feature_names: list[str]
    amount_cutoff: float | None
    anomaly_range: tuple[float | None, float | None] = (None, None)


def save_models(bundle: ModelBundle, path: str) -> None:
    modeling.save_forest(bundle.forest, f"{path}/random_forest")
    bundle.isolation_nodes.write.mode("overwrite").parquet(f"{path}/isolation_forest")
    record = {
        "means": bundle.means,
        "sds": bundle.sds,
        "features": bundle.feature_names,
        "amount_cutoff": bundle.amount_cutoff,
        "anomaly_range": list(bundle.anomaly_range),
        "forest_parts": len(modeling.forest_parts(bundle.forest)),
    }
    sinks.write_record(bundle.isolation_nodes.sparkSession, record, f"{path}/scaler")


def load_models(spark: SparkSession, path: str) -> ModelBundle:
    record = sinks.read_record(spark, f"{path}/scaler")
    return ModelBundle(
        forest=modeling.load_forest(f"{path}/random_forest", record.get("forest_parts", 1)),
        isolation_nodes=spark.read.parquet(f"{path}/isolation_forest"),
        means=record["means"],
        sds=record["sds"],
        feature_names=record["features"],
        amount_cutoff=record["amount_cutoff"],
        anomaly_range=tuple(record["anomaly_range"]),
    )


def score_payments(bundle: ModelBundle, payments: DataFrame) -> DataFrame:
    """``payments`` with the models' probability, normalised anomaly score (0-100) and composite risk columns.

    Each row is scored on its own, from the saved cut-off, scaler and score range only. A type that the models do
    not know sets no indicator.
    """
    types = [name.removeprefix("type_") for name in bundle.feature_names if name.startswith("type_")]
    rows = features.feature_matrix(payments, bundle.amount_cutoff, types, tuple(payments.columns))
    scaled = modeling.standardize(rows, bundle.means, bundle.sds)
    found = isolation.score_isolation_forest(bundle.isolation_nodes, scaled.withColumn("_model_input", F.col("scaled")), "_model_input")
    found = modeling.fraud_probability(bundle.forest, found)
    norm = scoring.normalized_anomaly(*bundle.anomaly_range)
    limited = F.least(F.greatest(norm, F.lit(0.0)), F.lit(100.0))
    # least() and greatest() skip NULLs, so a missing score must stay missing here.
    return scoring.with_risk(found.withColumn("anomaly_score_norm", F.when(norm.isNotNull(), limited)))
