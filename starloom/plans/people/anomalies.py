"""Unsupervised anomaly detection for records that pass the rule-based quality checks.

The model is a set of histograms, based on Goldstein and Dengel, "Histogram-based Outlier Score"
(2012). Each record is described by features, such as its phone number pattern or its geographic
region given its country. The score measures excess surprisal, in bits, relative to the most
frequent values, and the top contributing feature is reported as the reason.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    pmod,
    posexplode,
    regexp_replace,
    rint,
    shiftleft,
    shiftright,
    transform,
    translate,
    when,
)

from starloom.functions.dates import completed_years, real_date
from starloom.functions.logic import any_of, all_not_null
from starloom.functions.numbers import to_double
from starloom.operators.broadcasts import adaptive_broadcast_join
from starloom.operators.numbering import number_rows
from starloom.plans.quality.gate import record_faults
from starloom.sources.catalog import read_table
from starloom.sources.storage import Workspace, materialize
from starloom.sources.tables import overwrite_table

# A value is unusual once it is this many bits (32 times) rarer than the most frequent value.
UNUSUAL_THRESHOLD_BITS = 5.0

_ID_COLUMNS = ["record_id", "run_date", "uuid"]
_PATTERN_COLUMNS = ["first_name", "last_name", "username", "email", "nationality"]


def extract_features(records: DataFrame) -> DataFrame:
    """Return ``record_id``, ``run_date``, ``uuid`` and one column per feature with the record's histogram bin ID.

    The upper 32 bits of a bin ID hash the feature name and its context, and the lower 32 bits hash the value.
    """
    with_dates = records.withColumns(
        {"born": real_date("dob_date"), "registered": real_date("registered_date")}
    )
    # Use a single transform: one expression per column generates code that is too large for the JVM to compile.
    with_patterns = with_dates.withColumn(
        "shapes", transform(array(*_PATTERN_COLUMNS), _shape)
    )
    bin_ids = {
        name: shiftleft(F.hash(lit(name), context).cast("long"), 32)
        + pmod(F.hash(value), lit(2**32))
        for name, (context, value) in _feature_expressions().items()
    }
    return with_patterns.select(
        *_ID_COLUMNS, *(bin_id.alias(name) for name, bin_id in bin_ids.items())
    )


def fit_histograms(features: DataFrame) -> DataFrame:
    """Return each bin (``cell``) with its ``count`` and its rarity in ``bits``.

    Rarity is relative to the most frequent bin for the same feature and context.
    """
    bins = features.select(explode(array(*_feature_expressions())).alias("cell"))
    counts = materialize(
        bins.groupBy("cell").count().withColumn("context", shiftright("cell", 32))
    )
    max_counts = counts.groupBy("context").agg(F.max("count").alias("commonest"))
    counts_with_max = adaptive_broadcast_join(
        counts, max_counts, ["context"], "inner", ["cell"]
    )
    return counts_with_max.select(
        "cell", "count", log2(col("commonest") / col("count")).alias("bits")
    )


def score_records(features: DataFrame, histograms: DataFrame) -> DataFrame:
    """Return each record's ``score`` and top contributing feature, ``main_reason`` (null if nothing is unusual).

    Values not seen during fitting are assigned the maximum possible rarity.
    """
    max_bits = histograms.agg(log2(F.max("count"))).first()[0] or 0.0
    bins = features.select(
        *_ID_COLUMNS, posexplode(array(*_feature_expressions())).alias("trait", "cell")
    )
    scored_bins = adaptive_broadcast_join(
        bins, histograms.select("cell", "bits"), ["cell"], "left", ["record_id"]
    )
    # Integer millibits keep sums order-independent and allow the feature index to be packed into the same value.
    excess_millibits = rint(
        1_000
        * greatest(coalesce("bits", lit(max_bits)) - UNUSUAL_THRESHOLD_BITS, lit(0.0))
    ).cast("long")
    top_feature_index = pmod(
        F.min(col("trait") - excess_millibits * len(_feature_expressions())),
        len(_feature_expressions()),
    ).cast("int")
    return scored_bins.groupBy(*_ID_COLUMNS).agg(
        (F.sum(excess_millibits) / 1_000).alias("score"),
        when(
            F.sum(excess_millibits) > 0,
            get(lit(list(_feature_expressions())), top_feature_index),
        ).alias("main_reason"),
    )


def suspicious_record_scores(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Fit histograms on the archived records that pass the quality checks, and rank the records by descending score.

    The histograms are written to ``path``, which defaults to a scratch workspace.
    """
    valid_records = read_table(spark, data_dir, "landed_users").filter(
        ~any_of(record_faults().values())
    )
    features = materialize(extract_features(valid_records))
    histograms = overwrite_table(
        fit_histograms(features), path or Workspace(spark, "anomalies").path
    )
    return number_rows(
        score_records(features, histograms), [desc("score"), "record_id"], "rank"
    )


@cache
def _feature_expressions() -> dict[str, tuple[Column, Column]]:
    """Map each feature name to expressions for the context it is conditioned on and for its value."""
    global_context = lit(0)
    country = col("country")
    features = {
        f"{name}_shape": (global_context, get("shapes", index))
        for index, name in enumerate(_PATTERN_COLUMNS)
    }
    for name in ("phone", "cell"):
        features[f"{name}_shape"] = (
            global_context,
            concat(
                translate(name, "123456789", "000000000"), _is_placeholder_number(name)
            ),
        )
    max_length = greatest(
        *map(
            length,
            ("first_name", "last_name", "username", "email", "street_name", "city"),
        )
    )
    geo_bucket = concat_ws(
        ",",
        *(
            floor(least(to_double(axis), lit(999)) / 15)
            for axis in ("latitude", "longitude")
        ),
    )
    uuid_pattern = translate("uuid", "123456789abcdefABCDEF", "0" * 21)
    age_diff = F.abs(col("dob_age").cast("long") - completed_years("born", "run_date"))
    return features | {
        "uuid_shape": (
            global_context,
            concat(uuid_pattern, col("uuid").rlike("[A-F]").cast("string")),
        ),
        "text_length": (global_context, floor(log2(max_length))),
        "gender": (global_context, col("gender")),
        "impossible_date": (global_context, ~all_not_null(["born", "registered"])),
        "age_at_registration": (
            global_context,
            floor(completed_years("born", "registered") / 10),
        ),
        "registered_in_future": (
            global_context,
            (col("registered") > col("run_date")).eqNullSafe(True),
        ),
        "reported_age": (global_context, (age_diff > 1).eqNullSafe(True)),
        "position_for_country": (country, geo_bucket),
        "time_zone_for_country": (country, col("timezone_offset")),
    }


def _shape(text: Column) -> Column:
    """Return the character class pattern of a string: ``Ann-Marie 2`` becomes ``Aa-Aa 9``."""
    shape = text
    for pattern, replacement in (
        (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
        (r"\p{Lu}+", "A"),
        ("[0-9]+", "9"),
    ):
        shape = regexp_replace(shape, pattern, replacement)
    return shape


def _is_placeholder_number(column_name: str) -> Column:
    """Return whether a phone number is a single repeated digit, as is typical of placeholders, cast to a string."""
    return col(column_name).rlike(r"\A[^0-9]*+([0-9])(?:\1|[^0-9])*+\z").cast("string")
