"""Readmission model: will a patient return within 30 days of an encounter's end?

A score uses only what was known when the encounter ended: its own attributes
and diagnoses, the patient's, and the patient's visits up to that day. The
supplied readmission flag tells what happened afterwards and is left out.

A patient's history is summed per (patient, day) before any window runs, so a
window partition is no longer than the calendar, however many visits the
patient has.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions.cleaning import strip_label
from claimlake.operators.clinical import READMISSION_WINDOW_DAYS, readmissions_within_30_days

CATEGORICAL = ("visit_type", "department", "admission_type", "diagnosis_code", "age_group", "gender", "insurance_type", "state")
#: How far back the patient's visits are counted, in days.
LOOK_BACK = (30, 90, 365)
NUMERIC = ("log_stay", "diagnoses", "chronic", *[f"visits_{d}d" for d in LOOK_BACK], "urgent_365d", "chronic_365d")
#: Visits that were not planned.
URGENT = ("EMERGENCY", "INPATIENT")
#: Length of the feature vector; labels are hashed into it, so no list of labels is gathered.
HASHED_FEATURES = 1 << 14


def patient_history(visits: DataFrame) -> DataFrame:
    """Per patient and end date, sums over the patient's visits up to that day, the ending one included.

    ``visits`` has ``patient_id``, ``visit_date``, ``end_date``, ``urgent`` and ``chronic``.
    """
    day = lambda c: F.datediff(c, F.lit("1970-01-01").cast("date"))
    seen = visits.groupBy("patient_id", day("visit_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("urgent").alias("urgent"), F.sum("chronic").alias("chronic"))
    ends = visits.select("patient_id", day("end_date").alias("day"), "end_date").distinct()
    days = ends.unionByName(seen, allowMissingColumns=True)

    def over(column: str, back: int) -> Column:
        window = Window.partitionBy("patient_id").orderBy("day").rangeBetween(-back, 0)
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    return days.select("patient_id", "end_date", *[over("n", d).alias(f"visits_{d}d") for d in LOOK_BACK],
                       over("urgent", 365).alias("urgent_365d"), over("chronic", 365).alias("chronic_365d")).where(
        F.col("end_date").isNotNull())


def readmission_features(encounters: DataFrame, dim_patient: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """One row per encounter with a patient and a visit date: features, outcome, and whether it is held out.

    ``label`` is NULL where the outcome cannot be known yet: the encounter ended
    less than 30 days before the latest visit.
    """
    chronic = (strip_label("chronic_flag") == "yes").cast("int")
    found = diagnoses.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("diagnoses"), F.coalesce(F.sum(chronic), F.lit(0)).alias("chronic"))
    own = encounters.where(F.col("patient_id").isNotNull() & F.col("visit_date").isNotNull()).select(
        "encounter_id", "patient_id", "visit_date", F.coalesce("discharge_date", "visit_date").alias("end_date"), "visit_type",
        "department", "admission_type", "diagnosis_code", "length_of_stay").join(found, "encounter_id", "left").fillna(
        0, ["diagnoses", "chronic"]).withColumn("urgent", F.coalesce(F.col("visit_type").isin(*URGENT), F.lit(False)).cast("int"))
    patients = dim_patient.where(F.col("patient_id").isNotNull()).select(
        "patient_id", "age_group", "gender", "insurance_type", "state")
    outcomes = readmissions_within_30_days(encounters).select("encounter_id", "readmitted_30d")
    joined = (own.join(patient_history(own), ["patient_id", "end_date"]).join(patients, "patient_id", "left")
              .join(outcomes, "encounter_id"))
    # The encounter itself is no history, where its visit date lies in the period.
    since = F.datediff("end_date", "visit_date")
    without_own = {f"visits_{d}d": 1 for d in LOOK_BACK} | {"urgent_365d": F.col("urgent"), "chronic_365d": F.col("chronic")}
    counts = [F.log1p((F.col(c) - F.when(since.between(0, int(c.split("_")[1][:-1])), own_part).otherwise(0)).cast("double")).alias(c)
              for c, own_part in without_own.items()]
    latest = encounters.where(F.col("patient_id").isNotNull()).agg(F.max("visit_date")).first()[0]
    known = F.col("end_date") <= F.date_sub(F.lit(latest).cast("date"), READMISSION_WINDOW_DAYS)
    return joined.select(
        "encounter_id", *[F.coalesce(c, F.lit("<none>")).alias(c) for c in CATEGORICAL],
        F.log1p(F.greatest(F.coalesce(F.col("length_of_stay").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_stay"),
        F.col("diagnoses").cast("double").alias("diagnoses"), F.col("chronic").cast("double").alias("chronic"), *counts,
        F.when(known, F.col("readmitted_30d").cast("double")).alias("label"), F.col("patient_id").endswith("0").alias("in_holdout"))


def train_readmission_model(features: DataFrame) -> PipelineModel | None:
    """Fit on encounters that are not held out; None if their outcomes are unknown or all alike."""
    train = features.where(~F.col("in_holdout") & F.col("label").isNotNull())
    if train.select("label").distinct().count() < 2:
        return None
    hasher = FeatureHasher(inputCols=[*CATEGORICAL, *NUMERIC], outputCol="features", numFeatures=HASHED_FEATURES)
    return Pipeline(stages=[hasher, LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)


def score_encounters(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """The probability of a return per encounter; without a model, the known share of returns (0 if none is known)."""
    if model is None:
        share = features.agg(F.avg("label")).first()[0] or 0.0
        return features.select("encounter_id", F.lit(share).cast("double").alias("readmission_probability"), "in_holdout")
    return model.transform(features).select(
        "encounter_id", vector_to_array("probability")[1].alias("readmission_probability"), "in_holdout")


def holdout_auc(model: PipelineModel, features: DataFrame) -> float:
    """Area under the ROC curve over held-out encounters with a known outcome."""
    test = model.transform(features.where(F.col("in_holdout") & F.col("label").isNotNull()))
    return BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(test)
