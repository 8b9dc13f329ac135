"""Review-priority scores: which contracts carry a mistyped amount.

Reviewers label contracts ``fix`` (the amount was mistyped, typically a
thousandfold) or ``keep``.  Features are computed per contract from its rows
with DataFrame aggregations, relative to the contractor's typical amount, and
a logistic regression (Spark MLlib, trained on the executors) scores every
contract.  Contracts whose id is divisible by five are held out from training
and used to report the area under the ROC curve.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.operators.reviews import reviews_in_force

FEATURES = (
    "log_max",
    "log_ratio",
    "round_thousands",
    "no_cents",
    "log_rows",
    "negative",
)
HOLDOUT_MODULUS = 5


def _log10(c):
    return F.log10(F.abs(c) + F.lit(1.0))


def contract_features(rows: DataFrame) -> DataFrame:
    """One row per non-NULL ContractId with numeric features."""
    amount = F.col("AmountToPay").cast("double")
    key = F.coalesce(F.col("normalized_Contractors"), F.lit(""))
    # Mean log amount per contractor: order-insensitive, so reruns agree.
    typical = rows.where(amount.isNotNull()).groupBy(key.alias("k")).agg(
        F.avg(_log10(amount)).alias("typical_log")
    )
    per = (
        rows.where(F.col("ContractId").isNotNull())
        .groupBy("ContractId")
        .agg(
            F.max(F.abs(amount)).alias("max_amount"),
            F.min(amount).alias("min_amount"),
            F.count(F.lit(1)).alias("rows"),
            F.min(key).alias("k"),
        )
    )
    m = F.coalesce(F.col("max_amount"), F.lit(0.0))
    return per.join(typical, on="k", how="left").select(
        "ContractId",
        _log10(m).alias("log_max"),
        (_log10(m) - F.coalesce(F.col("typical_log"), _log10(m))).alias("log_ratio"),
        ((F.pmod(m, F.lit(1000.0)) == 0) & (m > 0)).cast("double").alias("round_thousands"),
        (F.pmod(m * 100, F.lit(100.0)) == 0).cast("double").alias("no_cents"),
        _log10(F.col("rows").cast("double")).alias("log_rows"),
        (F.coalesce(F.col("min_amount"), F.lit(0.0)) < 0).cast("double").alias("negative"),
    )


def labelled(reviews: DataFrame) -> DataFrame:
    force = reviews_in_force(reviews)
    return force.where(F.col("decision").isin("fix", "keep")).select(
        "ContractId", (F.col("decision") == "fix").cast("double").alias("label")
    )


def train_and_score(rows: DataFrame, reviews: DataFrame) -> tuple[DataFrame, float | None]:
    """Scores ``p_fix`` for every contract, and the held-out ROC AUC (None when a
    held-out class is missing)."""
    feats = contract_features(rows)
    labels = labelled(reviews)
    data = feats.join(labels, on="ContractId", how="inner")
    held = F.pmod(F.col("ContractId"), F.lit(HOLDOUT_MODULUS)) == 0
    train = data.where(~held)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    train_v = assembler.transform(train)
    scaler_model = scaler.fit(train_v)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    model = lr.fit(scaler_model.transform(train_v))

    def score(df: DataFrame) -> DataFrame:
        scored = model.transform(scaler_model.transform(assembler.transform(df)))
        return scored.withColumn("p_fix", vector_to_array(F.col("probability")).getItem(1))

    test = score(data.where(held))
    auc = None
    classes = {r["label"] for r in test.select("label").distinct().collect()}
    if classes == {0.0, 1.0}:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC"
        ).evaluate(test)
    # Gradient sums depend on row order in their last bits; rounding keeps reruns identical.
    scores = score(feats).select("ContractId", F.round(F.col("p_fix"), 9).cast("double").alias("p_fix"))
    return scores, auc


def amount_error_scores(rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """``p_fix`` per distinct non-NULL ContractId of ``rows``."""
    return train_and_score(rows, reviews)[0]
