"""Shared intermediate tables of one data folder.

A ``Workspace`` knows where the input tables of a data folder live and hands
out the derived tables every job needs: ``tx`` (cleaned), ``px`` (exact
duplicates removed), ``cur`` (current model scores) and ``sc`` (scored
payments). Each is written once to the table store and read back by later
jobs, so the cleaning and scoring shuffles run once per input version.
"""

from __future__ import annotations

import hashlib

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmonitor import schema
from txmonitor.operators import calibration, cleaning, features, isolation, model_store, modeling, scoring, tuning
from txmonitor.operators.model_store import ModelBundle
from txmonitor.plans.published import PublishedTables
from txmonitor.plans.store import TableStore, input_fingerprint, path_exists
from txmonitor.session import tables_root
from txmonitor.sources import tables

INPUT_TABLES = ("payments", "model_scores", "payment_csv_lines")


class Workspace:
    def __init__(self, spark: SparkSession, data_dir: str, store_root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        key = input_fingerprint(spark, [tables.table_path(data_dir, t) for t in INPUT_TABLES])
        self.store = TableStore(spark, key, store_root)
        # Tables that outlive their inputs: the folder depends on where the data lies, not on what it holds.
        place = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
        root = tables_root(spark)
        self.lasting_dir = f"{root}/txmonitor-tables/{place}" if root else None

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        """The workspace of ``data_dir`` as its input files are now."""
        return cls(spark, data_dir)

    # Inputs -------------------------------------------------------------
    def payments(self) -> DataFrame:
        return tables.read_payments(self.spark, self.data_dir)

    def model_scores(self) -> DataFrame:
        return tables.read_model_scores(self.spark, self.data_dir)

    def csv_lines(self) -> DataFrame:
        return tables.read_csv_lines(self.spark, self.data_dir)

    # Derived tables -------------------------------------------------------
    def tx(self) -> DataFrame:
        """Cleaned payments (see ``cleaning.clean_transactions``)."""
        return self.store.table("tx", lambda: cleaning.clean_transactions(self.payments(), self.store.table))

    def px(self) -> DataFrame:
        """Payments with exact re-deliveries removed (see ``cleaning.dedup_exact``)."""
        return self.store.table("px", lambda: cleaning.dedup_exact(self.payments(), self.store.table))

    def load_profile(self) -> DataFrame:
        """Load accounting of the payment log (one aggregation; cheap enough to recompute)."""
        return cleaning.load_profile(self.payments())

    # Scores ------------------------------------------------------------------
    def cur(self) -> DataFrame:
        """Current score per loaded payment, merged from the score log."""
        return self.store.table(
            "current_scores", lambda: scoring.merge_latest_scores(self.model_scores(), self.payments())
        )

    def sc(self) -> DataFrame:
        """Scored payments: deduplicated payments joined to current scores."""
        return self.store.table("scored", lambda: scoring.blend_risk_scores(self.px(), self.cur()))

    def anomaly_cutoff(self) -> float | None:
        record = self.store.record(
            "anomaly_cutoff", lambda: {"cutoff": scoring.anomaly_flag(self.px(), self.cur())[1]}
        )
        return record["cutoff"]

    def anomaly_flags(self) -> DataFrame:
        """Payments with their anomaly score and contamination-based flag."""
        flagged, _ = scoring.anomaly_flag(self.px(), self.cur(), cutoff=self.anomaly_cutoff())
        return flagged

    def sweep(self) -> DataFrame:
        return self.store.table("threshold_sweep", lambda: tuning.threshold_sweep(self.sc()))

    def tuned(self) -> dict:
        """The alert-rules row: recommended threshold, its metrics and baselines."""
        def build():
            row = tuning.tune_alert_threshold(self.sc(), self.sweep()).first()
            return row.asDict()

        return self.store.record("tuned_threshold", build)

    # Features and models ---------------------------------------------------------
    def amount_cutoff(self) -> float | None:
        """Exact 99th-percentile amount over px, the ``highAmount`` feature's cut-off."""
        return self.store.record(
            "amount_cutoff", lambda: {"cutoff": features.high_amount_quantile(self.px())[0]}
        )["cutoff"]

    def vocabulary(self) -> list[str]:
        """Raw type values with an indicator feature, in code-point order (the feature order)."""
        return self.store.record("type_vocabulary", lambda: {"types": features.type_vocabulary(self.px())})["types"]

    def feature_names(self) -> list[str]:
        return features.feature_names(self.vocabulary())

    def features(self) -> DataFrame:
        """Feature vectors of px; cheap to derive, so computed on read rather than stored."""
        return features.feature_matrix(self.px(), self.amount_cutoff(), self.vocabulary())

    def split_rule(self) -> modeling.SplitRule:
        """Which labelled payments are held out, as one hash limit per class."""

        def build() -> dict:
            rule = modeling.split_rule(self.px())
            return {"seed": rule.seed, "limits": [[c, *limit] for c, limit in rule.limits.items()]}

        record = self.store.record("split_rule", build)
        return modeling.SplitRule(record["seed"], {c: (h, txn_id) for c, h, txn_id in record["limits"]})

    def split(self) -> DataFrame:
        labelled = self.px().filter(F.col("isFraud").isNotNull())
        return labelled.select("txn_id", "isFraud", self.split_rule().role().alias("split"))

    def scaler(self) -> tuple[list[float], list[float]]:
        def build():
            means, sds = modeling.scaler_statistics(self.features().filter(self.split_rule().role() == "train"))
            return {"means": means, "sds": sds, "features": self.feature_names()}

        record = self.store.record("scaler", build)
        return record["means"], record["sds"]

    def with_scaled(self, payments: DataFrame) -> DataFrame:
        """``payments`` with the standardised feature vector that both models read, in ``scaled``."""
        rows = features.feature_matrix(payments, self.amount_cutoff(), self.vocabulary(), tuple(payments.columns))
        return modeling.standardize(rows, *self.scaler())

    def scaled_all(self) -> DataFrame:
        """Every px row with its role (NULL without a label) and standardised feature vector, computed on read.

        As a table, the vectors would take more room than the payments.
        """
        return self.with_scaled(self.px().withColumn("split", self.split_rule().role()))

    def scaled_training_rows(self) -> DataFrame:
        return self.scaled_all().filter(F.col("split") == "train")

    def weights(self) -> DataFrame:
        return modeling.balanced_weights(self.split())

    def random_forest(self) -> modeling.Forest:
        """The fitted class-weighted random forest, saved in the store."""

        def fit():
            return modeling.fit_forest_in_parts(self.scaled_training_rows(), len(self.feature_names()))

        if not self.store.durable:
            return self.store.remember("random_forest", fit)

        path = self.store.path("random_forest")

        def fit_and_save() -> dict:
            forest = fit()
            modeling.save_forest(forest, path)
            return {"parts": len(modeling.forest_parts(forest))}

        def load_or_fit():
            return modeling.load_forest(path, self.store.record("random_forest_parts", fit_and_save)["parts"])

        return self.store.remember("random_forest", load_or_fit)

    def forest_nodes(self) -> DataFrame:
        """The nodes of all trees of the saved random forest."""
        return modeling.forest_nodes(self.random_forest(), self.store.path("random_forest"), self.spark)

    def calibration(self) -> tuple[IsotonicRegressionModel | None, int | None]:
        """The calibration of fraud probabilities and the last step it was fitted to; both None without outcomes."""

        def fit() -> tuple[IsotonicRegressionModel | None, int | None]:
            return calibration.fit_calibration(calibration.outcomes(self.sc())) or (None, None)

        if not self.store.durable:
            return self.store.remember("calibration", fit)
        path = self.store.path("calibration")

        def fit_and_save() -> dict:
            model, until = fit()
            if model is not None:
                model.write().overwrite().save(path)
            return {"fitted_through": until}

        until = self.store.record("calibration_fit", fit_and_save)["fitted_through"]
        return (None, None) if until is None else (IsotonicRegressionModel.load(path), until)

    def isolation_nodes(self) -> DataFrame:
        """Node table of the isolation forest fitted on scaled training rows."""
        return self.store.table(
            "isolation_forest",
            lambda: isolation.fit_isolation_forest(self.scaled_training_rows()),
        )

    def isolation_scores(self) -> DataFrame:
        """Every px row with its role and raw isolation-forest anomaly score."""
        return self.store.table(
            "isolation_scores", lambda: isolation.score_isolation_forest(self.isolation_nodes(), self.scaled_all())
        )

    def forest_probabilities(self) -> DataFrame:
        """Random-forest class-1 probability and argmax label of every px row, with its own label and role."""
        return self.store.table(
            "forest_probabilities",
            lambda: modeling.fraud_probability(
                self.random_forest(), self.scaled_all().select("txn_id", "isFraud", "split", "scaled")
            ),
        )

    def model_scored(self) -> DataFrame:
        """px scored by the trained models, with composite risk tiers.

        Payments keep their columns from one model to the next, so no scores are joined to them.
        """

        def build():
            rows = self.isolation_scores()
            normed = rows.withColumn("anomaly_score_norm", scoring.normalized_anomaly(*scoring.anomaly_bounds(rows)))
            scored = modeling.fraud_probability(self.random_forest(), self.with_scaled(normed))
            return scoring.with_risk(scored).select(*schema.SCORED_COLUMNS)

        return self.store.table("model_scored", build)

    def models(self) -> ModelBundle:
        """Both fraud models of these payments, loaded from where an earlier run saved them, else trained and saved.

        They are found again by the payments alone: newly landed files or another release do not train them anew.
        """

        def trained() -> ModelBundle:
            means, sds = self.scaler()
            scores = scoring.anomaly_bounds(self.isolation_scores())
            return ModelBundle(
                self.random_forest(), self.isolation_nodes(), means, sds, self.feature_names(), self.amount_cutoff(), scores
            )

        if not self.lasting_dir:
            return self.store.remember("models", trained)
        payments = input_fingerprint(self.spark, [tables.table_path(self.data_dir, "payments")], "")
        path = f"{self.lasting_dir}/models/{payments}"
        if not path_exists(self.spark, f"{path}/scaler/_SUCCESS"):  # the scaler is written last
            model_store.save_models(trained(), path)
        return model_store.load_models(self.spark, path)

    # Published tables --------------------------------------------------------------
    def published(self) -> PublishedTables:
        """The tables that other applications read by name."""
        if not self.lasting_dir:
            raise RuntimeError("nowhere to publish tables; set spark.txmonitor.tables.dir or spark.checkpoint.dir")
        return PublishedTables(self.spark, f"{self.lasting_dir}/published")

    def publish(self, tables: dict[str, DataFrame]) -> None:
        self.published().replace(self.store.key, tables)
