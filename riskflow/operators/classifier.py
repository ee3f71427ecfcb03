"""WiFi risk classifier: an MLlib random forest in a saved pipeline.

The pipeline indexes the signal label, assembles the numeric gold columns
and the index in a fixed order, and fits 100 trees of depth at most 10 with
a square-root feature subset per split, seed 42.  MLlib has no minimum
number of rows to split a node; ``minInstancesPerNode=2`` bounds the
children instead.  The node that each row has reached in each tree is kept
between the levels, so no level walks the trees from their roots again.  A NULL or NaN reading becomes 0 before assembly.  The ordered
feature list is saved beside the pipeline.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions import tiers
from riskflow.functions.parsing import utc_instant

NUMERIC_FEATURES = ("signal_strength", "frequency", "location_lat", "location_lon", "hour_of_day",
                    "day_of_week", "is_weekend", "is_open_network", "is_wep", "is_5ghz",
                    "ssid_connection_count")
CATEGORICAL_FEATURES = ("signal_quality",)
LABEL = "is_high_risk"


#: Columns that scoring adds.
SCORE_OUTPUTS = ("risk_score", "is_high_risk", "risk_level", "inference_timestamp")


def _number(c: str) -> Column:
    return F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))


def _set_aside(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` with the columns ``names``, where it has them, renamed to ``input_<name>``."""
    return df.withColumnsRenamed({c: f"input_{c}" for c in names})


def build_pipeline(numeric: Sequence[str] = NUMERIC_FEATURES, categorical: Sequence[str] = CATEGORICAL_FEATURES,
                   label: str = LABEL, num_trees: int = 100, max_depth: int = 10, seed: int = 42) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"_i_{c}", handleInvalid="keep",
                              stringOrderType="alphabetAsc") for c in categorical]
    inputs = [f"_f_{c}" for c in numeric] + [f"_i_{c}" for c in categorical]
    assembler = VectorAssembler(inputCols=inputs, outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label", numTrees=num_trees,
                                    maxDepth=max_depth, featureSubsetStrategy="sqrt", seed=seed,
                                    minInstancesPerNode=2, maxMemoryInMB=1024,
                                    cacheNodeIds=True, checkpointInterval=-1)
    return Pipeline(stages=[*indexers, assembler, forest])


class RiskClassifier:
    """Fitted pipeline plus its ordered feature list."""

    def __init__(self, pipeline: PipelineModel, numeric: Sequence[str], categorical: Sequence[str]):
        self.pipeline = pipeline
        self.numeric = list(numeric)
        self.categorical = list(categorical)

    @classmethod
    def fit(cls, train: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES,
            categorical: Sequence[str] = CATEGORICAL_FEATURES, label: str = LABEL, **params) -> "RiskClassifier":
        data = train.select(*categorical, *[_number(c).alias(f"_f_{c}") for c in numeric],
                            F.col(label).cast("double").alias("_label"))
        model = build_pipeline(numeric, categorical, label, **params).fit(data)
        return cls(model, numeric, categorical)

    def probability(self, df: DataFrame, output: str = "probability") -> DataFrame:
        """Adds ``risk_score``: P(class 1), or the 0/1 label with ``output='label'``.

        Only the model's inputs go through the pipeline, so ``df`` may have any
        further columns.  One that is named like an output of this class is
        kept as ``input_<name>``.
        """
        inputs = [F.col(c).alias(c) for c in self.categorical]
        rows = _set_aside(df, SCORE_OUTPUTS[:1])
        apart = rows.select(F.struct(*rows.columns).alias("row"), *inputs, *[_number(c).alias(f"_f_{c}") for c in self.numeric])
        scored = self.pipeline.transform(apart)
        score = F.col("prediction") if output == "label" else vector_to_array(F.col("probability"))[1]
        return scored.select("row.*", score.cast("double").alias("risk_score"))

    def score(self, df: DataFrame, now=None, output: str = "probability") -> DataFrame:
        """risk_score, is_high_risk (> 0.5), risk_level tier and inference_timestamp, after the columns of ``df``."""
        scored = self.probability(_set_aside(df, SCORE_OUTPUTS), output)
        ts = F.current_timestamp() if now is None else utc_instant(now)
        return scored.withColumns({"is_high_risk": tiers.high_risk_flag("risk_score"),
                                   "risk_level": tiers.risk_level("risk_score"),
                                   "inference_timestamp": ts})

    def save(self, spark: SparkSession, path: str) -> None:
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        meta = json.dumps({"numeric": self.numeric, "categorical": self.categorical})
        spark.createDataFrame([(meta,)], "meta string").write.mode("overwrite").json(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskClassifier":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        return cls(PipelineModel.load(f"{path}/pipeline"), meta["numeric"], meta["categorical"])
