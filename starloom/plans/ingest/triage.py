"""Report what the extract silently drops: unusable responses and values that become null during flattening."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starloom.functions.logic import first_matching_label
from starloom.plans.ingest import payload
from starloom.sources.catalog import read_table
from starloom.sources.storage import Workspace, materialize
from starloom.sources.tables import overwrite_table


def triage(responses: DataFrame, quarantine_path: str) -> DataFrame:
    """Return each response's ``outcome`` and count of ``records``, and quarantine unusable ones with their bodies.

    Responses are classified before deduplication, so the large bodies of valid responses are never shuffled.
    """
    outcome = first_matching_label(
        {
            "no_answer": isnull("http_status"),
            "http_error": ~payload.call_succeeded(),
            "ok": col("records") > 0,
            "empty": col("records") == 0,
            "no_results": payload.is_valid_json(),
        },
        otherwise="malformed",
    )
    is_unusable = col("outcome") != "ok"
    diagnostics = struct("request_id", "url", "http_status", "transport_error", "body")
    classified = materialize(
        responses.withColumn(
            "records", when(payload.call_succeeded(), array_size(payload.results()))
        )
        .withColumn("outcome", outcome)
        .select(
            "response_id",
            "run_date",
            "outcome",
            coalesce("records", lit(0)).cast("long").alias("records"),
            when(is_unusable, diagnostics).alias("evidence"),
        )
        .dropDuplicates(["response_id"])
    )
    overwrite_table(
        classified.filter(is_unusable).select(
            "response_id", "run_date", "outcome", "evidence.*"
        ),
        quarantine_path,
    )
    return classified.drop("evidence")


def find_cast_failures(responses: DataFrame) -> DataFrame:
    """Return one row per non-null date or integer value that fails to cast, with its ``raw_value``."""
    cast_checks = [
        struct(
            lit(name).alias("column_name"),
            when(coerced.isNull(), col(name)).alias("raw_value"),
        )
        for name, coerced in payload.coercions().items()
    ]
    users = payload.parse_raw_users(payload.successful_responses(responses))
    check_results = users.select(
        "run_date", "response_id", "position", inline(array(*cast_checks))
    )
    return check_results.filter(isnotnull("raw_value"))


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify logged responses as valid, empty, malformed or failed, and quarantine all but the valid ones."""
    return triage(
        read_table(spark, data_dir, "api_responses"),
        Workspace(spark, "triage") / "quarantine",
    )


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates and integers in the logged responses that the extract cannot parse."""
    return find_cast_failures(read_table(spark, data_dir, "api_responses"))
