"""Held-out split, scaling, class weights and the supervised fraud model.

``stratified_split`` gives each labelled payment a reproducible train or test
role with exact class shares, without a global sort: ``split_rule`` finds one
hash limit per class, and the role is then a plain column of any table with the
ids and labels.

The random forest is MLlib's ``RandomForestClassifier`` with per-row balanced
class weights; the isolation forest lives in ``isolation``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce
from operator import add

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txmonitor.config import MODEL, ModelSettings
from txmonitor.functions.stats import running_totals

HASH_BUCKET_BITS = 16
SAMPLED_AT_ONCE = 1_000_000_000  # rows times trees up to which all trees of a forest grow together
TREES_AT_ONCE = 50  # beyond that

#: A random forest, whole or in parts. Its probability is the mean over the trees of all parts.
Forest = RandomForestClassificationModel | tuple[RandomForestClassificationModel, ...]


def test_quotas(class_counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Test rows per class: each within one of share * n_c, summing to ceil(share * N)."""
    total = sum(class_counts.values())
    target = int(math.ceil(test_share * total - 1e-9))
    base = {c: int(math.floor(test_share * n)) for c, n in class_counts.items()}
    rest = target - sum(base.values())
    by_remainder = sorted(class_counts, key=lambda c: (-(test_share * class_counts[c] - base[c]), c))
    for c in by_remainder[:rest]:
        base[c] += 1
    return base


@dataclass(frozen=True)
class SplitRule:
    """Which labelled rows are held out: per class, those up to a (hash, txn_id) limit, both included."""

    seed: int
    limits: dict[int, tuple[int, int]]

    def role(self) -> Column:
        """'test' or 'train' from ``txn_id`` and ``isFraud``; NULL for rows without a label."""
        place = F.struct(_split_hash(self.seed).alias("h"), F.col("txn_id").alias("id"))
        held_out = F.lit(False)
        for label, (h, txn_id) in self.limits.items():
            limit = F.struct(F.lit(h).cast("long").alias("h"), F.lit(txn_id).cast("long").alias("id"))
            held_out = held_out | ((F.col("isFraud") == label) & (place <= limit))
        return F.when(F.col("isFraud").isNotNull(), F.when(held_out, "test").otherwise("train"))


def _split_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("txn_id"))


def split_rule(px: DataFrame, test_share: float = MODEL.test_share, seed: int = MODEL.seed) -> SplitRule:
    """The rule that holds out the exact quota of each class, smallest seeded hashes first.

    A table of counts per class and hash bucket shows in which bucket a class reaches its quota; only the rows
    of that bucket are ranked, to find the last one held out.
    """
    rows = px.filter(F.col("isFraud").isNotNull()).select("txn_id", "isFraud", _split_hash(seed).alias("_h"))
    rows = rows.withColumn("_b", F.shiftright("_h", 64 - HASH_BUCKET_BITS).cast("int"))
    per_class: dict[int, list[tuple[int, int]]] = {}
    for r in rows.groupBy("isFraud", "_b").agg(F.count(F.lit(1)).alias("n")).collect():
        per_class.setdefault(r["isFraud"], []).append((r["_b"], r["n"]))
    quotas = test_quotas({c: sum(n for _, n in v) for c, v in per_class.items()}, test_share)
    last = F.lit(False)
    rank = F.row_number().over(Window.partitionBy("isFraud").orderBy("_h", "txn_id"))
    on_edge = F.lit(False)
    for c, buckets in per_class.items():
        seen = 0
        for b, n in sorted(buckets):
            if quotas[c] and seen + n >= quotas[c]:
                on_edge = on_edge | ((F.col("isFraud") == c) & (F.col("_b") == b))
                last = last | ((F.col("isFraud") == c) & (F.col("_r") == quotas[c] - seen))
                break
            seen += n
    edge = rows.filter(on_edge).withColumn("_r", rank).filter(last).collect()
    return SplitRule(seed, {r["isFraud"]: (r["_h"], r["txn_id"]) for r in edge})


def stratified_split(px: DataFrame, test_share: float = MODEL.test_share, seed: int = MODEL.seed) -> DataFrame:
    """(txn_id, isFraud, split) for every labelled row; 'test' holds the exact quota per class.

    The rows of each class with the smallest seeded hashes of ``txn_id`` go to
    test, so membership depends only on the seed and the ids.
    """
    role = split_rule(px, test_share, seed).role()
    return px.filter(F.col("isFraud").isNotNull()).select("txn_id", "isFraud", role.alias("split"))


def split_step(payments: DataFrame, share: float) -> int | None:
    """The smallest step with at least ``share`` of the payments at or before it; None without payments."""
    steps = running_totals(payments.groupBy("step").agg(F.count(F.lit(1)).alias("n")), "step", ["n"])
    total = payments.count()
    return steps.filter(F.col("n_cum") >= F.lit(share * total)).agg(F.min("step")).first()[0]


def class_weight(train: DataFrame) -> Column:
    """Weight n / (2 * n_c) of a training row's class, so each of the two classes weighs n / 2."""
    counts = {r["isFraud"]: r["n"] for r in train.groupBy("isFraud").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    weight = F.lit(None).cast("double")
    for c, nc in counts.items():
        weight = F.when(F.col("isFraud") == c, F.lit(n / (2 * nc))).otherwise(weight)
    return weight


def balanced_weights(split: DataFrame) -> DataFrame:
    """Training rows with the weight of their class (see ``class_weight``)."""
    train = split.filter(F.col("split") == "train")
    return train.select("txn_id", "isFraud", class_weight(train).alias("weight"))


def scaler_statistics(train: DataFrame) -> tuple[list[float], list[float]]:
    """Mean and population standard deviation of each position of ``features`` over the training rows.

    MLlib's ``Summarizer`` folds every training vector into running moments
    in one tree aggregation; the sample variance it reports is turned into the
    population deviation with the factor (n - 1) / n.
    """
    summary = train.select(
        Summarizer.metrics("mean", "variance", "count").summary(array_to_vector("features")).alias("s")
    ).first()["s"]
    n = summary["count"]
    means = [float(m) for m in summary["mean"].toArray()]
    factor = (n - 1) / n if n else 0.0
    sds = [math.sqrt(max(float(v), 0.0) * factor) for v in summary["variance"].toArray()]
    return means, sds


def standardize(features: DataFrame, means: list[float], sds: list[float], column: str = "features") -> DataFrame:
    """Replace ``column`` by ``scaled``: (x - mean) / sd per position, x - mean when sd is 0."""
    mean_arr = F.array(*[F.lit(float(m)) for m in means])
    sd_arr = F.array(*[F.lit(float(s) if s else 1.0) for s in sds])
    scaled = F.transform(column, lambda x, i: (x - F.element_at(mean_arr, i + 1)) / F.element_at(sd_arr, i + 1))
    return features.withColumn("scaled", scaled).drop(column)


def fit_random_forest(
    train: DataFrame, n_features: int, settings: ModelSettings = MODEL
) -> RandomForestClassificationModel:
    """Class-weighted random forest on scaled features.

    ``train`` has isFraud and ``scaled``. Each split considers
    floor(sqrt(d)) features, as the classic random-forest recipe prescribes.
    """
    data = train.select(
        array_to_vector("scaled").alias("features"),
        F.col("isFraud").cast("double").alias("label"),
        class_weight(train).alias("weight"),
    )
    subset = max(1, int(math.floor(math.sqrt(n_features))))
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        numTrees=settings.forest_trees,
        maxDepth=settings.forest_depth,
        seed=settings.seed,
        featureSubsetStrategy=str(subset),
        impurity="gini",
        maxBins=32,
        maxMemoryInMB=2048,
        # Remembered node ids would take four bytes a row and tree in every pass, far more than the rows themselves.
        cacheNodeIds=False,
        subsamplingRate=1.0,
        bootstrap=True,
    )
    # The forest reads its input only to choose split candidates and to bin the rows, and keeps the binned ones.
    return forest.fit(data)


def fit_forest_in_parts(train: DataFrame, n_features: int, settings: ModelSettings = MODEL) -> Forest:
    """The forest of ``fit_random_forest``, grown in parts, one after another, if there are many training rows.

    While it grows trees, MLlib keeps a number for each row and tree: how often the tree's sample has the row. For
    all trees at once these numbers take several times the room of the rows.
    """
    trees = settings.forest_trees
    at_once = trees if train.count() * trees <= SAMPLED_AT_ONCE else TREES_AT_ONCE
    # Partitions sample with the seed plus their number, so the seeds of two parts lie far apart.
    parts = [
        replace(settings, forest_trees=min(at_once, trees - first), seed=settings.seed + first * 1_000_000)
        for first in range(0, trees, at_once)
    ]
    return tuple(fit_random_forest(train, n_features, part) for part in parts)


def forest_parts(forest: Forest) -> tuple[RandomForestClassificationModel, ...]:
    return forest if isinstance(forest, tuple) else (forest,)


def _shares(forest: Forest) -> list[float]:
    """Each part's share of all trees."""
    trees = [part.getNumTrees for part in forest_parts(forest)]
    return [n / sum(trees) for n in trees]


def fraud_probability(forest: Forest, scaled: DataFrame) -> DataFrame:
    """``scaled``'s other columns with fraud_probability (of class 1) and rf_label (the likelier class)."""
    kept = [c for c in scaled.columns if c != "scaled"]
    out = scaled.select(*kept, array_to_vector("scaled").alias("features"))
    found = []
    for number, (part, share) in enumerate(zip(forest_parts(forest), _shares(forest))):
        name = f"_probability_{number}"
        out = part.transform(out, {part.probabilityCol: name, part.rawPredictionCol: "", part.predictionCol: ""})
        # A forest that only saw the class 0 has no probability of class 1.
        found.append(F.coalesce(F.get(vector_to_array(name), F.lit(1)), F.lit(0.0)) * F.lit(share))
    scored = out.select(*kept, reduce(add, found).alias("fraud_probability"))
    return scored.withColumn("rf_label", (F.col("fraud_probability") > 0.5).cast("int"))


def _part_path(path: str, number: int) -> str:
    return f"{path}_{number}" if number else path


def save_forest(forest: Forest, path: str) -> None:
    """Save the first part at ``path`` and the others beside it."""
    for number, part in enumerate(forest_parts(forest)):
        part.write().overwrite().save(_part_path(path, number))


def load_forest(path: str, parts: int) -> Forest:
    return tuple(RandomForestClassificationModel.load(_part_path(path, number)) for number in range(parts))


def forest_nodes(forest: Forest, path: str, spark: SparkSession) -> DataFrame:
    """The nodes of all trees of ``forest``, which was saved at ``path``; no two trees have the same treeID."""
    tables, first = [], 0
    for number, part in enumerate(forest_parts(forest)):
        nodes = spark.read.parquet(f"{_part_path(path, number)}/data")
        tables.append(nodes.withColumn("treeID", F.col("treeID") + F.lit(first)))
        first += part.getNumTrees
    return reduce(DataFrame.unionByName, tables)


def feature_importance(forest: Forest, names: list[str], spark) -> DataFrame:
    """Impurity importance per named feature, most important first."""
    values = sum(part.featureImportances.toArray() * share for part, share in zip(forest_parts(forest), _shares(forest))).tolist()
    rows = [(n, float(v)) for n, v in zip(names, values)]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(F.desc("importance"), "feature")
