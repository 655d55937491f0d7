"""Claim denial model: logistic regression on claim, patient and visit attributes.

Features use only what is known when a claim is submitted (payer, payment
method, billed amount, billing month, visit type and patient demographics);
status, denial reason and paid amounts are excluded because they reveal the
outcome. Training, scoring and evaluation are Spark ML stages, so the model
trains on partitions in parallel and scores every claim in one pass.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.keys import spread_null_key
from claimlake.operators.kpis import DENIED

CATEGORICAL = ("insurance_provider", "payment_method", "visit_type", "age_group", "gender",
               "ethnicity", "state")
PAID = "PAID"
#: Length of the feature vector; labels are hashed into it, so no list of labels is gathered.
HASHED_FEATURES = 1 << 14


def claim_features(fact_claims: DataFrame, encounters: DataFrame) -> DataFrame:
    enc = encounters.where(F.col("encounter_id").isNotNull()).select(
        F.col("encounter_id").alias("_eid"), "visit_type")
    joined = fact_claims.join(enc, spread_null_key(fact_claims["encounter_id"], "billing_id", "claim_id", "patient_id") == enc["_eid"], "left")
    status = F.col("claim_status")
    label = F.when(status == DENIED, 1.0).when(status == PAID, 0.0)
    return joined.select(
        "billing_id",
        *[F.coalesce(F.col(c), F.lit("<none>")).alias(c) for c in CATEGORICAL],
        F.log1p(F.greatest(F.coalesce(F.col("billed_amount").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_billed"),
        F.col("billed_amount").isNull().cast("double").alias("billed_missing"),
        F.coalesce(F.col("claim_month"), F.lit(0)).cast("string").alias("claim_month"),
        label.alias("label"),
        F.coalesce(F.col("billing_id").endswith("0"), F.lit(False)).alias("in_holdout"),
    )


def denial_pipeline() -> Pipeline:
    hasher = FeatureHasher(inputCols=[*CATEGORICAL, "claim_month", "log_billed", "billed_missing"], outputCol="features",
                           numFeatures=HASHED_FEATURES)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                            elasticNetParam=0.0)
    return Pipeline(stages=[hasher, lr])


def train_denial_model(features: DataFrame) -> PipelineModel:
    train = features.where(~F.col("in_holdout") & F.col("label").isNotNull())
    return denial_pipeline().fit(train)


def load_denial_model(path: str) -> PipelineModel:
    """A stored model; scoring uses the stored form, which carries no training data."""
    return PipelineModel.load(path)


def score_claims(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select("billing_id", vector_to_array("probability")[1].alias("denial_probability"),
                         "in_holdout")


def holdout_auc(model: PipelineModel, features: DataFrame) -> float:
    test = features.where(F.col("in_holdout") & F.col("label").isNotNull())
    scored = model.transform(test)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(scored)
