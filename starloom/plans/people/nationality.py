"""Impute missing nationalities from features of a user's name, phone numbers and email."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_union,
    avg,
    col,
    concat,
    concat_ws,
    count_distinct,
    exp,
    explode,
    lit,
    log1p,
    min_by,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substring,
    substring_index,
    when,
)

from starloom.functions.text import dialled_number, normalize_text, is_blank
from starloom.operators.broadcasts import adaptive_broadcast_join
from starloom.plans.people.evaluation import report_metrics
from starloom.schemas import DOUBLE, TEXT, schema
from starloom.sources.catalog import read_table
from starloom.sources.storage import Workspace, materialize
from starloom.sources.tables import overwrite_table

log = logging.getLogger(__name__)

# Users whose UUID ends in one of these are held out from training for evaluation.
HOLDOUT_SUFFIXES = ("0", "1", "2")
SMOOTHING = 0.02

# Weights are natural logs: `prior` is the class prior, `cost` is the class's penalty per feature,
# and `gain` offsets that penalty for a feature (`clue`) seen with the class in training.
NATIONALITY_MODEL_SCHEMA = schema(
    clue=TEXT, predicted_nationality=TEXT, prior=DOUBLE, cost=DOUBLE, gain=DOUBLE
)
# Added to every user so that predictions fall back to the majority class when no other feature is known.
_BIAS_FEATURE = ""


def fit_nationality_model(users: DataFrame) -> DataFrame:
    """Fit a Naive Bayes model with one ``NATIONALITY_MODEL_SCHEMA`` row per observed feature and nationality pair."""
    features = _with_features(users).select(
        "nationality", explode(array_append("clues", _BIAS_FEATURE)).alias("clue")
    )
    counts = materialize(features.groupBy("nationality", "clue").count())
    is_bias = col("clue") == _BIAS_FEATURE
    vocabulary_size, majority_class = counts.agg(
        count_distinct("clue"),
        min_by("nationality", struct(~is_bias, -col("count"), "nationality")),
    ).first()
    class_stats = counts.groupBy("nationality").agg(
        F.log(F.max("count")).alias("prior"),
        F.log(F.sum("count") / SMOOTHING + vocabulary_size).alias("cost"),
    )
    feature_counts = counts.filter(~is_bias | (col("nationality") == majority_class))
    gain = when(is_bias, 0.0).otherwise(log1p(col("count") / SMOOTHING))
    model = adaptive_broadcast_join(
        feature_counts, class_stats, ["nationality"], "inner", ["clue"]
    )
    return model.select("clue", "nationality", "prior", "cost", gain).toDF(
        *NATIONALITY_MODEL_SCHEMA.names
    )


def predict_nationalities(model: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``user_uuid``, the most likely ``predicted_nationality`` and its ``confidence`` for each user.

    Only nationalities that share a feature with the user are considered. Naive Bayes treats correlated
    features as independent, so ``confidence`` is useful for ranking but overestimates the probability.
    Use held-out accuracy to assess the model.
    """
    features = _with_features(users).select(
        "user_uuid",
        size("clues").alias("clues"),
        explode(array_append("clues", _BIAS_FEATURE)).alias("clue"),
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    score = F.round(F.max(col("prior") - col("clues") * col("cost")) + F.sum("gain"), 6)
    odds = exp(col("score") - F.max("score").over(Window.partitionBy("user_uuid")))
    top_class = min_by(
        "predicted_nationality", struct(-col("score"), "predicted_nationality")
    )
    return (
        adaptive_broadcast_join(features, model, ["clue"], "inner", ["user_uuid"])
        .groupBy("user_uuid", "predicted_nationality")
        .agg(score.alias("score"))
        .withColumn("odds", odds)
        .groupBy("user_uuid")
        .agg(
            top_class.alias("predicted_nationality"),
            F.round(1 / F.sum("odds"), 9).alias("confidence"),
        )
    )


def nationality_imputation(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Train a model and predict nationalities for unlabelled and held-out users.

    The model and its held-out accuracy are written under ``path``, which defaults to a scratch workspace.
    """
    folder = path or Workspace(spark, "nationality").path
    has_label = ~is_blank("nationality")
    users = read_table(spark, data_dir, "dim_users").withColumn(
        "held_out", has_label & substring("user_uuid", -1, 1).isin(*HOLDOUT_SUFFIXES)
    )
    is_training = has_label & ~col("held_out")
    if users.filter(is_training).isEmpty():
        log.warning("no user has a nationality to learn from")
        return users.selectExpr(
            "user_uuid",
            "held_out",
            "string(null) AS predicted_nationality",
            "0d AS confidence",
        )

    model = overwrite_table(
        fit_nationality_model(users.filter(is_training)), f"{folder}/model"
    )
    users_to_score = users.filter(~is_training)
    labels = users_to_score.select("user_uuid", "held_out", "nationality")
    predictions = materialize(
        labels.join(predict_nationalities(model, users_to_score), "user_uuid")
    )
    is_correct = col("predicted_nationality") == col("nationality")
    report_metrics(
        folder, predictions.filter("held_out"), accuracy=avg(is_correct.cast("double"))
    )
    return predictions.drop("nationality")


def _with_features(users: DataFrame) -> DataFrame:
    """Add ``clues``, an array of feature tokens that vary by country.

    Tokens cover phone country and area codes, name and mailbox suffixes, non-ASCII name characters and email domain.
    """
    normalized_users = users.withColumns(
        {"_first": normalize_text("first_name"), "_last": normalize_text("last_name")}
    )
    features = {"domain": substring_index(normalize_text("email"), "@", -1)}
    for name in ("phone", "cell"):
        country_code = regexp_extract(name, r"^ *\+([0-9]+)[ .-]", 1)
        national_number = dialled_number(
            regexp_replace(name, r"^ *(\+[0-9]+[ .-])?[^1-9]*", "")
        )
        features |= {
            f"{name} country": nullif(country_code, lit("")),
            f"{name} area": substring(national_number, 1, 2),
        }
    for length in (2, 3):
        features[f"surname end {length}"] = substring("_last", -length, length)
    features["name end"] = substring("_first", -2, 2)
    features["mailbox end"] = regexp_extract(
        normalize_text("email"), r"(\p{L}{1,3})[^\p{L}@]*@", 1
    )
    tokens = array(
        *(concat(lit(f"{prefix}:"), value) for prefix, value in features.items())
    )
    non_ascii_chars = regexp_extract_all(
        concat_ws("", "_first", "_last"), lit(r"[^\x00-\x7f]"), 0
    )
    return normalized_users.select(
        *users.columns,
        array_union(array_compact(tokens), non_ascii_chars).alias("clues"),
    )
