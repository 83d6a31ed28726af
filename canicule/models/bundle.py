"""Fitted classifiers as bundles: feature scaling, MLlib members and how members combine.

A bundle is what an experiment saves and what the explainers load:

* ``features`` in model order, and optional standardization statistics
  (training means and population deviations; a zero deviation scales to 0);
* one or more fitted MLlib models (``members``);
* a combination rule: ``single`` (the member's class-1 probability), ``mean``
  (soft vote of the members) or ``calibrated`` (the mean of per-member
  sigmoids of the decision margin, ``1 / (1 + exp(a * m + b))``).

Scoring is a chain of MLlib ``transform`` calls plus column expressions, so it
runs on the executors over any number of rows. Saving writes each member with
MLlib's own writer next to a small JSON description.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml.classification import (
    LinearSVCModel,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canicule.models.boosting import BoostedTrees

MEMBER_CLASSES = {
    "random_forest": RandomForestClassificationModel,
    "boosted_trees": BoostedTrees,
    "logistic": LogisticRegressionModel,
    "linear_svm": LinearSVCModel,
    "mlp": MultilayerPerceptronClassificationModel,
    "calibrated_svm": LinearSVCModel,
    "mlp_ensemble": MultilayerPerceptronClassificationModel,
}


@dataclass
class Scaler:
    """Standardization with training means and population deviations."""

    means: list[float]
    stds: list[float]

    @classmethod
    def fit(cls, rows: DataFrame, features) -> "Scaler":
        stats = rows.agg(
            *[F.avg(F.col(f).cast("double")).alias(f"m{i}") for i, f in enumerate(features)],
            *[F.stddev_pop(F.col(f).cast("double")).alias(f"s{i}") for i, f in enumerate(features)],
        ).collect()[0]
        k = len(features)
        return cls([float(stats[f"m{i}"] or 0.0) for i in range(k)], [float(stats[f"s{i}"] or 0.0) for i in range(k)])

    def columns(self, features) -> list[Column]:
        out = []
        for f, m, s in zip(features, self.means, self.stds):
            c = F.col(f).cast("double")
            out.append((F.lit(0.0) if s == 0 else (c - F.lit(m)) / F.lit(s)).alias(f"__x_{f}"))
        return out


def assemble(df: DataFrame, features, scaler: Scaler | None, output: str = "features") -> DataFrame:
    """Add a feature vector, standardized when a scaler is given (nulls count as 0)."""
    if scaler is None:
        cols = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f"__x_{f}") for f in features]
    else:
        cols = [F.coalesce(c, F.lit(0.0)) for c in scaler.columns(features)]
        cols = [c.alias(f"__x_{f}") for c, f in zip(cols, features)]
    with_x = df.select("*", *cols)
    vec = VectorAssembler(inputCols=[f"__x_{f}" for f in features], outputCol=output)
    return vec.transform(with_x).drop(*[f"__x_{f}" for f in features])


@dataclass
class ClassifierBundle:
    kind: str
    features: list[str]
    members: list
    scaler: Scaler | None = None
    combine: str = "single"
    calibration: list[tuple[float, float]] = field(default_factory=list)

    def member_probabilities(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """The rows with one class-1 score column per member (named __p0, __p1, ...)."""
        x = assemble(df, self.features, self.scaler, "__features")
        names = []
        for i, m in enumerate(self.members):
            m = m.copy()
            m.setFeaturesCol("__features")
            m.setPredictionCol(f"__pred{i}")
            if hasattr(m, "setRawPredictionCol"):
                m.setRawPredictionCol(f"__raw{i}")
            if hasattr(m, "setProbabilityCol"):
                m.setProbabilityCol(f"__prob{i}")
            x = m.transform(x)
            if self.combine == "calibrated":
                a, b = self.calibration[i]
                margin = vector_to_array(F.col(f"__raw{i}"))[1]
                p = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(a) * margin + F.lit(b)))
            else:
                p = vector_to_array(F.col(f"__prob{i}"))[1]
            x = x.withColumn(f"__p{i}", p)
            names.append(f"__p{i}")
        drop = [c for c in x.columns if c.startswith(("__raw", "__prob", "__pred"))] + ["__features"]
        return x.drop(*drop), names

    def transform(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add proba_heatwave (class-1 probability) and pred_heatwave (1 when proba >= threshold)."""
        x, names = self.member_probabilities(df)
        proba = sum((F.col(n) for n in names), F.lit(0.0)) / F.lit(float(len(names)))
        return (
            x.withColumn("proba_heatwave", proba)
            .withColumn("pred_heatwave", F.when(F.col("proba_heatwave") >= threshold, 1).otherwise(0).cast("int"))
            .drop(*names)
        )

    def margin(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds``: the first member's raw class-1 margin (the linear models' output)."""
        x = assemble(df, self.features, self.scaler, "__features")
        m = self.members[0].copy()
        m.setFeaturesCol("__features")
        m.setRawPredictionCol("__raw")
        m.setPredictionCol("__pred")
        if hasattr(m, "setProbabilityCol"):
            m.setProbabilityCol("__prob")
        out = m.transform(x).withColumn("log_odds", vector_to_array(F.col("__raw"))[1])
        return out.drop(*[c for c in ("__raw", "__pred", "__prob", "__features") if c in out.columns])

    # Persistence -------------------------------------------------------

    def describe(self) -> dict:
        return {
            "kind": self.kind,
            "features": list(self.features),
            "scaler": None if self.scaler is None else {"means": self.scaler.means, "stds": self.scaler.stds},
            "combine": self.combine,
            "calibration": [list(c) for c in self.calibration],
            "members": len(self.members),
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the description and every member under ``path``, replacing an earlier save."""
        path = path.rstrip("/")
        for i, m in enumerate(self.members):
            m.write().overwrite().save(f"{path}/member_{i}")
        desc = json.dumps(self.describe())
        spark.createDataFrame([(desc,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/bundle")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClassifierBundle":
        path = path.rstrip("/")
        desc = json.loads(spark.read.text(f"{path}/bundle").first()[0])
        member_cls = MEMBER_CLASSES[desc["kind"]]
        members = [member_cls.load(f"{path}/member_{i}") for i in range(desc["members"])]
        scaler = None if desc["scaler"] is None else Scaler(desc["scaler"]["means"], desc["scaler"]["stds"])
        return cls(
            kind=desc["kind"],
            features=desc["features"],
            members=members,
            scaler=scaler,
            combine=desc["combine"],
            calibration=[tuple(c) for c in desc["calibration"]],
        )
