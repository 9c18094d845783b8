"""Loss propensity: learn which payments end in a loss case, and score recent payments.

Payments are the newest versions over the whole history (non-NULL ids). The label is
whether any loss case names the payment. Features come only from the payment's event
versions: the newest version's amount and dimensions, plus how many versions it had and
whether its amount or decision changed between them. A Spark ML pipeline (hashed
dimension values, logistic regression) trains on payments whose newest version
occurred before the cutoff and scores the rest; training and scoring are distributed, and
the fitted model is deterministic for the same input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.clocks import ts_lit
from daymark.functions.text import matches_types
from daymark.operators.versions import latest_per_key
from daymark.plans.config import DAILY_KPI, ReportSpec
from daymark.schemas import ALERT_DIMENSIONS, DIMENSIONS
from daymark.session import ensure_checkpoint_dir
from daymark.sources.tables import read_named

TRAIN_BEFORE = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)

CATEGORICAL = tuple(DIMENSIONS) + tuple(ALERT_DIMENSIONS)
NUMERIC = ("log_amount", "amount_missing", "versions", "amount_changed", "decision_changed", "remittance_length")
HASHED_WIDTH = 1024


def payment_features(events: DataFrame, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """One row per payment (non-NULL id): newest version's fields and version-history features."""
    versions = events.where(matches_types(F.col("event_type"), spec.event_types) & F.col("lifecycle_id").isNotNull())
    newest = latest_per_key(
        versions, "lifecycle_id", ("event_id", "occurred_at", "amount_usd", "remittance_info") + CATEGORICAL
    )
    history = versions.groupBy("lifecycle_id").agg(
        F.count(F.lit(1)).alias("versions"),
        # Two distinct non-NULL values exist exactly when the minimum differs from the maximum.
        F.coalesce(F.min("amount_usd") != F.max("amount_usd"), F.lit(False)).cast("double").alias("amount_changed"),
        F.coalesce(F.min("outcome_decision") != F.max("outcome_decision"), F.lit(False))
        .cast("double")
        .alias("decision_changed"),
    )
    amount = F.col("amount_usd").cast("double")
    return newest.join(history, "lifecycle_id").select(
        "lifecycle_id",
        "occurred_at",
        F.log1p(F.greatest(F.coalesce(amount, F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        F.col("amount_usd").isNull().cast("double").alias("amount_missing"),
        F.col("versions").cast("double").alias("versions"),
        "amount_changed",
        "decision_changed",
        F.coalesce(F.length("remittance_info"), F.lit(0)).cast("double").alias("remittance_length"),
        *[F.coalesce(F.upper(F.trim(F.col(c))), F.lit("<null>")).alias(c) for c in CATEGORICAL],
    )


def loss_labels(features: DataFrame, loss_cases: DataFrame) -> DataFrame:
    cases = loss_cases.where(F.col("lifecycle_id").isNotNull()).select("lifecycle_id").distinct()
    flagged = cases.withColumn("label", F.lit(1.0))
    return features.join(flagged, "lifecycle_id", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


def propensity_estimator() -> Pipeline:
    """Hash the dimension values to a fixed width, assemble features, weighted logistic regression.

    Hashing needs no list of the values, however many a dimension has.
    """
    return Pipeline(
        stages=[
            FeatureHasher(inputCols=list(CATEGORICAL), outputCol="dimensions", numFeatures=HASHED_WIDTH),
            VectorAssembler(inputCols=[*NUMERIC, "dimensions"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100, weightCol="weight"),
        ]
    )


def train_and_score(features: DataFrame, cutoff: dt.datetime = TRAIN_BEFORE) -> DataFrame:
    """Fit on payments before `cutoff` (class-balanced weights) and score the others."""
    before = F.col("occurred_at") < ts_lit(cutoff)
    train = features.where(F.coalesce(before, F.lit(False)))
    rate = train.agg(F.avg("label").alias("r")).collect()[0]["r"] or 0.5
    weight = F.when(F.col("label") == 1.0, F.lit(0.5 / max(rate, 1e-9))).otherwise(F.lit(0.5 / max(1 - rate, 1e-9)))
    fitted = propensity_estimator().fit(train.withColumn("weight", weight))
    encode = PipelineModel(stages=fitted.stages[:-1])
    regression = fitted.stages[-1]
    encoded = encode.transform(features.where(~F.coalesce(before, F.lit(False))))
    return encoded.select("lifecycle_id", logistic_score(regression).alias("loss_score"))


def logistic_score(regression) -> F.Column:
    """The fitted model's probability of a loss, as a built-in expression over `features`.

    Scoring from the coefficients keeps the work in the JVM expression engine and does not
    ship the fitted model object to the executors.
    """
    weights = F.array(*[F.lit(float(w)) for w in regression.coefficients.toArray()])
    margin = F.aggregate(
        F.zip_with(vector_to_array(F.col("features")), weights, lambda x, w: x * w),
        F.lit(float(regression.intercept)),
        lambda total, term: total + term,
    )
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def loss_propensity_model(spark: SparkSession, tables_dir: str, spec: ReportSpec = DAILY_KPI) -> DataFrame:
    """Loss scores in [0, 1] for payments whose newest version occurred on or after the cutoff."""
    features = payment_features(read_named(spark, tables_dir, "payment_events"), spec)
    labelled = loss_labels(features, read_named(spark, tables_dir, "loss_cases"))
    ensure_checkpoint_dir(spark)
    return train_and_score(labelled.checkpoint())  # read by every pass of the fit, and by the scoring
