"""What reviews teach about fraud: a probability for every open claim.

The scoring rules have fixed points. This model learns from reviewed flags how much each
rule, claim type and policy type really says, as a check on those points. All features
are yes or no, so the reviewed claims come down to a few hundred distinct cases with
counts, and training takes the same effort however many claims there are.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimguard.operators.fraud import DEFAULT_RULES, is_open, rule_inputs
from claimguard.sources.tables import Tables

_TYPES = ("claim_type", "policy_type")
FEATURES = (*[r.name for r in DEFAULT_RULES], *_TYPES)


def rule_features(t: Tables) -> DataFrame:
    """Distinct claims rows of known policies with FEATURES: 1 for each rule that holds, and types."""
    return rule_inputs(t.claims, t.policies, "claim_type").select(
        "claim_id", "claim_date", "status", *_TYPES,
        *[F.coalesce(r.condition(), F.lit(False)).cast("int").alias(r.name) for r in DEFAULT_RULES])


def reviewed_cases(features: DataFrame, flags: DataFrame) -> DataFrame:
    """(FEATURES, fraud, claims): how many reviewed claims rows of each kind proved fraudulent or not.

    One confirmed flag makes a claim fraudulent; else one false positive clears it.
    """
    outcomes = flags.where(F.col("review_outcome").isin("Confirmed Fraud", "False Positive")).groupBy(
        "claim_id").agg(F.max((F.col("review_outcome") == "Confirmed Fraud").cast("int")).alias("fraud"))
    return features.join(outcomes, "claim_id").groupBy(*FEATURES, "fraud").agg(
        F.count(F.lit(1)).cast("double").alias("claims"))


def train(cases: DataFrame, penalty: float = 0.005) -> PipelineModel | None:
    """A logistic regression that minimises the mean log loss plus `penalty` times the squared weights.

    None unless there are both fraudulent and cleared claims.
    """
    if cases.select("fraud").distinct().count() < 2:
        return None
    indexed, encoded = [f"_{c}_index" for c in _TYPES], [f"_{c}" for c in _TYPES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(_TYPES), outputCols=indexed, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=False),
        VectorAssembler(inputCols=[*[r.name for r in DEFAULT_RULES], *encoded], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="fraud", weightCol="claims",
                           probabilityCol="_probability", rawPredictionCol="_raw",
                           predictionCol="_prediction", regParam=2 * penalty,
                           standardization=False, maxIter=500, tol=1e-10)]).fit(cases)


def learned_weights(cases: DataFrame, model: PipelineModel | None) -> DataFrame:
    """(feature, weight, points): what the model learnt, beside the fixed points of the rules."""
    rules = [(r.name, r.points) for r in DEFAULT_RULES]
    if model is None:
        rows = [(name, None, points) for name, points in rules]
    else:
        names = [f"{column}: {label}" for column, labels in zip(_TYPES, model.stages[0].labelsArray)
                 for label in [*labels, "any other"]]
        weights = model.stages[-1].coefficients.toArray().tolist()
        rows = [(name, w, points) for (name, points), w in zip(
            [*rules, *[(name, None) for name in names]], weights, strict=True)]
        rows.append(("intercept", model.stages[-1].intercept, None))
    return cases.sparkSession.createDataFrame(rows, "feature string, weight double, points int")


def fraud_probabilities(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """(claim_id, claim_date, fraud_probability) for every open claims row; null without a model."""
    rows = features.where(is_open())
    if model is None:
        return rows.select("claim_id", "claim_date",
                           F.lit(None).cast("double").alias("fraud_probability"))
    return model.transform(rows).select(
        "claim_id", "claim_date", vector_to_array("_probability")[1].alias("fraud_probability"))
