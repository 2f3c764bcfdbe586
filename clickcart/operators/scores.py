"""How likely a visit is to end in an order, judged at its start."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.operators.analyses import attach_totals

# What is known when a session starts.
KNOWN_AT_START = ["utm_source", "utm_campaign", "device_type", "is_repeat_session", "landing_page"]
HASHED_FEATURES = 4096
LEAST_PROBABILITY = 1e-6
# Holds values that few sessions have close to the overall rate.
PRIOR_SESSIONS = 10.0


def session_conversion_scores(fct_sessions: DataFrame, days: int = 90) -> DataFrame:
    """Score the sessions of the last ``days`` with a logistic regression that
    has learned from all earlier ones.

    Sessions that look alike at their start are one row of the training data,
    weighted by how many of them converted and how many did not, so its size
    follows the number of different starts and not the traffic.  If the
    earlier sessions are none, or all ended alike, every score is their
    conversion rate, drawn slightly towards one half.
    """
    known = [F.first(column).alias(column) for column in ("session_started_at", *KNOWN_AT_START)]
    sessions = fct_sessions.groupBy("website_session_id").agg(
        *known, F.max("is_converted_session").alias("is_converted_session"))
    newest = fct_sessions.agg(F.max("session_started_at").alias("newest"))
    is_new = F.col("session_started_at") > F.col("newest") - F.make_dt_interval(F.lit(days))
    sessions = attach_totals(sessions, newest).withColumn("is_new", is_new).withColumn(
        "is_repeat_session", F.col("is_repeat_session").cast("string"))
    starts = sessions.where(~F.col("is_new")).groupBy(*KNOWN_AT_START).agg(
        F.count_if("is_converted_session").alias("converted"), F.count(F.lit(1)).alias("sessions"))
    outcomes = starts.select(*KNOWN_AT_START, F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("converted").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("sessions") - F.col("converted")).cast("double").alias("weight")),
    )).alias("outcome")).select(*KNOWN_AT_START, "outcome.*").where("weight > 0")
    weights = {row.label: row.weight for row in outcomes.groupBy("label").agg(F.sum("weight").alias("weight")).collect()}
    scored = sessions.where("is_new")
    if len(weights) == 2:
        hasher = FeatureHasher(inputCols=KNOWN_AT_START, outputCol="features", numFeatures=HASHED_FEATURES)
        penalty = PRIOR_SESSIONS / sum(weights.values())
        learner = LogisticRegression(weightCol="weight", regParam=penalty, standardization=False)
        model = learner.fit(hasher.transform(outcomes))
        scored = model.transform(hasher.transform(scored)).withColumn("score", vector_to_array("probability")[1])
    else:
        converted, others = weights.get(1.0, 0.0), weights.get(0.0, 0.0)
        scored = scored.withColumn("score", F.lit((converted + 1) / (converted + others + 2)))
    return scored.select(
        "website_session_id", "session_started_at", "is_converted_session",
        F.greatest(F.lit(LEAST_PROBABILITY), F.least(F.lit(1 - LEAST_PROBABILITY), "score")).alias("conversion_probability"))
