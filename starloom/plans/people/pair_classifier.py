"""Duplicate account classifier trained on labelled account pairs."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    avg,
    col,
    count_if,
    get,
    greatest,
    isnotnull,
    least,
    levenshtein,
    lit,
    nullif,
    regexp_replace,
    struct,
    substring_index,
    try_divide,
)

from starloom.functions.text import dialled_number, normalize_text, fold_spacing
from starloom.operators.skew import salted_join
from starloom.plans.people.evaluation import report_metrics
from starloom.session import run_in_parallel
from starloom.sources.catalog import read_tables
from starloom.sources.literals import create_arrow_dataframe
from starloom.sources.storage import Workspace, materialize

# Labelled pairs whose id is a multiple of this value are held out for evaluation.
HOLDOUT_MODULUS = 5

# Strings with a greater Levenshtein distance are treated as completely different.
MAX_EDIT_DISTANCE = 3

_FUZZY_MATCH_FIELDS = ("first_name", "last_name", "mailbox", "handle")
_EXACT_MATCH_FIELDS = ("email", "title", "gender", "nationality")
FEATURES = [
    *_FUZZY_MATCH_FIELDS,
    *_EXACT_MATCH_FIELDS,
    "number",
    "name",
    "name_and_contact",
]


def build_pair_features(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``pair_id``, ``same_person`` and the ``FEATURES`` for each pair whose accounts both exist.

    Each feature is a discrete, symmetric similarity score from 0 (different) to 1 (matching).
    """
    accounts = users.select("user_uuid", _comparison_fields())
    joined = pairs
    for side in ("left", "right"):
        key = f"{side}_uuid"
        joined = salted_join(
            joined,
            accounts.toDF(key, side),
            [key],
            "inner",
            ["pair_id"],
            count_in=pairs,
        )
    scores = {
        name: _edit_similarity(col(f"left.{name}"), col(f"right.{name}"))
        for name in _FUZZY_MATCH_FIELDS
    }
    scores |= {
        name: col(f"left.{name}") == col(f"right.{name}")
        for name in _EXACT_MATCH_FIELDS
    }
    scores["number"] = arrays_overlap("left.numbers", "right.numbers")
    return (
        joined.select(
            "pair_id",
            "same_person",
            *(value.cast("double").alias(name) for name, value in scores.items()),
        )
        .fillna(0.0, list(scores))
        # Different people can share a phone (relatives) or a name, so both must match to suggest a duplicate.
        .withColumn("name", least("first_name", "last_name"))
        .withColumn("name_and_contact", least("name", greatest("email", "number")))
    )


def fit_pair_model(train_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on pair features. Identical rows become one weighted row to keep iterations cheap."""
    weighted = train_df.groupBy(
        *FEATURES, col("same_person").cast("double").alias("label")
    ).count()
    # Add one full match and one full mismatch as a prior, in case labels are scarce.
    prior_rows = [(*[value] * len(FEATURES), value, 1) for value in (0.0, 1.0)]
    prior = create_arrow_dataframe(train_df.sparkSession, prior_rows, weighted.schema)
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(weightCol="count", regParam=0.003, maxIter=25, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(materialize(weighted.unionByName(prior)))


def score_pairs(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add the match probability, ``score``, and the prediction at a 0.5 threshold, ``predicted_same``."""
    scored = model.transform(features).select(
        *features.columns, vector_to_array("probability")[1].alias("score")
    )
    return scored.withColumn("predicted_same", col("score") >= 0.5)


def duplicate_pair_classifier(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Train a model and score the unlabelled and held-out pairs.

    The model and its holdout accuracy, precision and recall are saved under the new
    directory ``path``, which defaults to a scratch workspace.
    """
    output_dir = path or Workspace(spark, "pairs").path
    features = materialize(
        build_pair_features(
            *read_tables(spark, data_dir, "reviewed_pairs", "dim_users")
        )
    )
    is_labelled = isnotnull("same_person")
    is_training = is_labelled & (col("pair_id") % HOLDOUT_MODULUS != 0)
    model = fit_pair_model(features.filter(is_training))
    scored = score_pairs(model, features.filter(~is_training))

    actual = col("same_person")
    predicted = col("predicted_same")
    metrics = {
        "accuracy": avg((actual == predicted).cast("double")),
        "precision": try_divide(count_if(actual & predicted), count_if(predicted)),
        "recall": try_divide(count_if(actual & predicted), count_if(actual)),
    }
    run_in_parallel(
        spark,
        lambda: model.save(f"{output_dir}/model"),
        lambda: report_metrics(output_dir, scored.filter(is_labelled), **metrics),
    )
    return scored.select(
        "pair_id", is_labelled.alias("held_out"), "score", "predicted_same"
    )


def _comparison_fields() -> Column:
    def remove_digits(text: Column) -> Column:
        return regexp_replace(text, "[0-9]+", "")

    fields = {
        "first_name": fold_spacing("first_name"),
        "last_name": fold_spacing("last_name"),
        "mailbox": remove_digits(substring_index(normalize_text("email"), "@", 1)),
        "handle": remove_digits(normalize_text("username")),
        **{name: normalize_text(name) for name in _EXACT_MATCH_FIELDS},
    }
    phones = array(dialled_number("phone"), dialled_number("cell"))
    return struct(
        *(nullif(text, lit("")).alias(name) for name, text in fields.items()),
        phones.alias("numbers"),
    )


def _edit_similarity(left: Column, right: Column) -> Column:
    """Return Levenshtein similarity: 1 for equal strings, lower per edit, and null beyond ``MAX_EDIT_DISTANCE``."""
    scores_by_distance = [
        1 - distance / (MAX_EDIT_DISTANCE + 1)
        for distance in range(MAX_EDIT_DISTANCE + 1)
    ]
    return get(lit(scores_by_distance), levenshtein(left, right, MAX_EDIT_DISTANCE))
