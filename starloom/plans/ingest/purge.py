"""Purge deleted users from the response log so that rerunning the extract cannot restore them."""

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    from_json,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    transform,
    when,
)

from starloom.functions.logic import first_matching_label
from starloom.operators.broadcasts import KeySet, adaptive_broadcast_join
from starloom.operators.repeats import deduplicate_by_key
from starloom.plans.ingest.payload import results, with_marked_strings
from starloom.schemas import API_RESPONSES_SCHEMA, TEXT
from starloom.sources.catalog import read_tables
from starloom.sources.storage import Workspace, materialize
from starloom.sources.tables import StoredTable

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_SEPARATOR_PATTERN = re.compile(r"[\s,:]*")


def find_user_references(log: DataFrame) -> DataFrame:
    """Return ``response_id``, ``user_uuid`` and ``position`` for each logged record, regardless of HTTP status.

    If a body has no parseable results array, any text between two quotes is a candidate UUID with a null position.
    """
    records = with_marked_strings(log).select(
        "response_id", "body", results().alias("records")
    )
    uuids = transform(
        "records",
        lambda record: from_json(record, "login struct<uuid: string>")["login"]["uuid"],
    )
    quoted_strings = regexp_extract_all("body", lit('"([^"]*+)(?=")'))
    references = records.select(
        "response_id",
        isnull("records").alias("raw"),
        posexplode(coalesce(uuids, quoted_strings)),
    )
    return references.selectExpr(
        "response_id", "col AS user_uuid", "CASE WHEN NOT raw THEN pos END AS position"
    )


def purge_log(log: StoredTable, deletions: DataFrame) -> DataFrame:
    """Remove the users in ``deletions`` from all bodies, and null out unparseable bodies that reference them.

    No rows are dropped, and the remaining content of each body is preserved verbatim. Returns each affected
    ``response_id`` with the removed ``positions``, which is empty for a nulled body. The log is rewritten
    only if a response is affected, in which case its previous version is listed in ``unused_folders``.
    """
    responses = log.read()
    deleted_users = deletions.select("user_uuid").distinct()
    matches = adaptive_broadcast_join(
        find_user_references(responses),
        deleted_users,
        ["user_uuid"],
        "left_semi",
        ["response_id", "position"],
    )
    edits = materialize(
        matches.groupBy("response_id").agg(collect_set("position").alias("positions"))
    )
    if affected_count := edits.count():
        affected_keys = KeySet(edits.select("response_id"), affected_count)
        positions = col("positions")
        purged_body = arrow_udf(_purge_bodies, TEXT)(
            when(array_size(positions) > 0, col("body")), positions
        )
        updated = affected_keys.touched(responses).join(edits, "response_id", "left")
        updated = updated.withColumn(
            "body", when(positions.isNull(), col("body")).otherwise(purged_body)
        )
        log.replace(
            affected_keys.untouched(responses).unionByName(updated.drop("positions"))
        )
    return edits


def response_log_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the response log, purge users who requested deletion, and report the action taken on each response."""
    responses, deletions = read_tables(
        spark, data_dir, "api_responses", "user_deletions"
    )
    workspace = Workspace(spark, "purge")
    log = StoredTable(spark, workspace / "api_responses", API_RESPONSES_SCHEMA)
    log.replace(responses)
    edits = purge_log(log, deletions)
    if not all(map(workspace.remove, log.unused_folders())):
        raise OSError(f"an earlier copy of the log remains in {log.path}")

    purged_log = log.read()
    response_stats = (
        purged_log.groupBy("response_id")
        .agg(count("*").alias("copies"))
        .join(edits, "response_id", "left")
    )
    remaining_count = col("records_left")
    removed_count = array_size("positions").cast("long")
    return (
        adaptive_broadcast_join(
            deduplicate_by_key(purged_log, "response_id"),
            response_stats,
            ["response_id"],
            "inner",
            ["response_id"],
        )
        .withColumn("records_left", array_size(results()).cast("long"))
        .select(
            "response_id",
            "run_date",
            "copies",
            first_matching_label(
                {"purged": removed_count > 0, "cleared": removed_count == 0},
                otherwise="kept",
            ).alias("action"),
            "body",
            when(remaining_count.isNotNull(), coalesce(removed_count, lit(0))).alias(
                "records_removed"
            ),
            remaining_count,
        )
    )


def _purge_bodies(bodies: pa.Array, positions: pa.Array) -> pa.Array:
    edits = zip(bodies.to_pylist(), positions.to_pylist(), strict=True)
    return pa.array(
        [body and _remove_records(body, set(to_remove)) for body, to_remove in edits],
        pa.string(),
    )


def _remove_records(body: str, positions: set[int]) -> str:
    """Remove the results at ``positions`` by slicing the text, since a JSON round trip would reformat numbers."""
    member_spans = list(_iter_value_spans(body, body.index("{")))
    start, stop = {
        json.loads(body[slice(*key)]): value
        for key, value in zip(member_spans[::2], member_spans[1::2])
    }["results"]
    remaining_records = [
        body[slice(*span)]
        for index, span in enumerate(_iter_value_spans(body, start))
        if index not in positions
    ]
    return f"{body[:start]}[{','.join(remaining_records)}]{body[stop:]}"


def _iter_value_spans(text: str, bracket_offset: int) -> Iterator[tuple[int, int]]:
    """Yield the start and stop offsets of each array element, or each object key and value, in well-formed JSON."""
    decoder = json.JSONDecoder(parse_int=str)
    stop = bracket_offset + 1
    while text[start := _JSON_SEPARATOR_PATTERN.match(text, stop).end()] not in "]}":
        stop = decoder.raw_decode(text, start)[1]
        yield start, stop
