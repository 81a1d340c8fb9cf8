"""Parse API response bodies and flatten their nested user records."""

from collections.abc import Iterable
from functools import cache, partial
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    equal_null,
    from_json,
    get,
    get_json_object,
    isnotnull,
    lit,
    posexplode,
    regexp_replace,
    shiftright,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from starloom.functions.dates import leading_date
from starloom.functions.numbers import to_integer
from starloom.operators.broadcasts import adaptive_broadcast_join
from starloom.operators.numbering import total_before
from starloom.operators.repeats import deduplicate_by_key
from starloom.schemas import (
    DATE_COLUMNS,
    INTEGER_COLUMNS,
    LONG,
    MISSING_POSTCODE,
    TEXT,
    USER_JSON_PATHS,
    schema,
)
from starloom.session import run_in_parallel
from starloom.sources.service import MIN_ERROR_STATUS

# Responses whose IDs differ only in this many low-order bits share a block of record IDs.
_BLOCK_BITS = 12

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches the opening quote of an array element that is a string starting with "{".
_QUOTED_OBJECT_PATTERN = r'([\[,]\s*+")(?=\{(?:[^"\\]++|\\.)*+"\s*+[,\]])'

# The first pattern detects a field whose value has a fraction or an exponent.
# The second captures the text up to the next such number outside a string, then the number itself.
_HAS_FLOAT_PATTERN = r'"\s*+:\s*+-?[0-9]++[.eE]'
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)


def _build_nested_schema(paths: Iterable[str]) -> StructType:
    fields = {}
    for name, split_paths in groupby(
        sorted(path.partition(".") for path in paths), key=lambda parts: parts[0]
    ):
        child_paths = [rest for _, _, rest in split_paths if rest]
        fields[name] = _build_nested_schema(child_paths) if child_paths else TEXT
    return schema(**fields)


# Read every leaf as a string so that a type mismatch cannot invalidate its record or adjacent records.
USER_RECORD_SCHEMA = _build_nested_schema(USER_JSON_PATHS.values())
# A body between two sentinels. Spark populates the corrupt record column, `fault`, on any schema mismatch.
_WRAPPED_BODY_SCHEMA = schema(
    values=ArrayType(schema(results=ArrayType(USER_RECORD_SCHEMA), seal=LONG)),
    fault=TEXT,
)


def call_succeeded() -> Column:
    """Return whether the call received a response with a non-error HTTP status. Never null."""
    return isnotnull("http_status") & (col("http_status") < MIN_ERROR_STATUS)


def results(body: Column | str = "body") -> Column:
    """Return the body's ``results`` array as JSON strings, or null if it is missing or the body is invalid JSON."""

    def extract_results(values: Column) -> Column:
        return when(
            _has_valid_sentinel(values, get(values, 1)["seal"], body),
            get(values, 0)["results"],
        )

    return _evaluate_once(
        from_json(
            _wrap_with_sentinel(body),
            "array<struct<results: array<string>, seal: long>>",
            _STRICT_JSON_OPTIONS,
        ),
        extract_results,
    )


def is_valid_json(body: str = "body") -> Column:
    """Return whether the body is exactly one well-formed JSON value. Never null."""

    def check_sentinel(values: Column) -> Column:
        return _has_valid_sentinel(
            values, get_json_object(get(values, 1), "$.seal").try_cast("long"), body
        )

    return _evaluate_once(
        from_json(_wrap_with_sentinel(body), "array<string>", _STRICT_JSON_OPTIONS),
        check_sentinel,
    )


def filter_successful_calls(log: DataFrame) -> DataFrame:
    """Return successful calls, including duplicates, with only the columns the extract needs."""
    return log.filter(call_succeeded()).select(
        "run_date", "response_id", "requested_at", "body"
    )


def successful_responses(log: DataFrame) -> DataFrame:
    """Return successful responses deduplicated by ``response_id``. Only the bodies of duplicates are shuffled."""
    return deduplicate_by_key(filter_successful_calls(log), "response_id")


def with_marked_strings(responses: DataFrame) -> DataFrame:
    """Prefix string elements that look like JSON objects with a marker.

    Spark strips the quotes from string elements, so they would otherwise be mistaken for records.
    """
    return responses.withColumn("body", _mark_quoted_objects(col("body")))


def explode_results(responses: DataFrame) -> DataFrame:
    """Explode the results into one row per element, replacing ``body`` with ``position`` and a JSON ``record``."""
    return (
        with_marked_strings(responses)
        .select("*", posexplode(results()).alias("position", "record"))
        .drop("body")
    )


def parse_raw_users(responses: DataFrame) -> DataFrame:
    """Explode ``body`` into ``position`` and the user columns, keeping user values as raw strings."""
    # Quote numbers such as 12.50 or 1e3 so that Spark does not reformat them as doubles.
    body = col("body")
    body_with_quoted_floats = when(
        body.rlike(_HAS_FLOAT_PATTERN),
        regexp_replace(body, _NEXT_FLOAT_PATTERN, '$1"$2"'),
    ).otherwise(body)
    other_columns = [name for name in responses.columns if name != "body"]
    records = responses.withColumn("body", body_with_quoted_floats).select(
        *other_columns, posexplode(_parse_users()).alias("position", "user")
    )
    return records.selectExpr(
        *other_columns,
        "position",
        *(f"user.{path} AS {name}" for name, path in USER_JSON_PATHS.items()),
    )


def flatten_users(responses: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per record with ``position`` and typed user columns. Supports streaming."""
    postcode = coalesce("postcode", lit(MISSING_POSTCODE))
    return parse_raw_users(responses).withColumns({**coercions(), "postcode": postcode})


def landed_users(log: DataFrame, first_id: int = 1) -> DataFrame:
    """Return the users from successful responses in the landing schema, with ``extracted_at`` and ``record_id``.

    IDs increase from ``first_id`` by response and position, but are not consecutive. Responses with adjacent
    IDs form a block, in which each reserves one ID per two bytes of the longest body. This is an upper bound
    on its record count that requires no parsing, so only one row per block has to be joined to the bodies.
    """
    response_id = col("response_id")
    block = shiftright("response_id", _BLOCK_BITS)
    stride = F.max(F.expr("coalesce(octet_length(body), 0) div 2"))
    reserved_id_count = (F.max(response_id) - F.min(response_id) + 1) * stride
    blocks = (
        filter_successful_calls(log)
        .groupBy(block.alias("block"))
        .agg(
            F.min(response_id).alias("lowest"),
            stride.alias("stride"),
            reserved_id_count.alias("reserved"),
        )
    )
    compute_offsets = partial(total_before, blocks, ["block"], "reserved", "before")
    blocks, responses = run_in_parallel(
        log.sparkSession, compute_offsets, partial(successful_responses, log)
    )
    responses_with_offsets = adaptive_broadcast_join(
        responses.withColumn("block", block),
        blocks,
        ["block"],
        "inner",
        ["response_id"],
    )
    record_id = (
        first_id
        + col("before")
        + (response_id - col("lowest")) * col("stride")
        + col("position")
    )
    records = flatten_users(responses_with_offsets).withColumn("record_id", record_id)
    return records.withColumnRenamed("requested_at", "extracted_at").drop(
        *blocks.columns
    )


@cache
def coercions() -> dict[str, Column]:
    """Map each integer and date column to an expression that casts its raw string, yielding null on failure."""
    return {name: to_integer(name) for name in INTEGER_COLUMNS} | {
        name: leading_date(name) for name in DATE_COLUMNS
    }


@cache
def _parse_users() -> Column:
    """Parse the :func:`results` into ``USER_RECORD_SCHEMA`` structs.

    Each body is parsed in a single pass. A schema mismatch could invalidate adjacent records, so
    bodies that contain one fall back to per-record parsing.
    """
    body = col("body")
    body_hash = xxhash64("body")

    def extract_users(parsed: Column) -> Column:
        is_valid = parsed["fault"].isNull() & (
            parsed["values"]["seal"] == array(body_hash, lit(None), body_hash)
        )
        fallback_records = transform(
            results(_mark_quoted_objects(body)),
            lambda record: from_json(record, USER_RECORD_SCHEMA),
        )
        return when(is_valid, get(parsed["values"], 1)["results"]).otherwise(
            fallback_records
        )

    # Without the leading sentinel, a body could close the array and inject another under the same key.
    wrapped = concat(
        lit('{"values":['),
        _build_sentinel(body),
        lit(","),
        body,
        lit(","),
        _build_sentinel(body),
        lit("]}"),
    )
    return _evaluate_once(
        from_json(
            wrapped,
            _WRAPPED_BODY_SCHEMA,
            _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "fault"},
        ),
        extract_users,
    )


def _mark_quoted_objects(body: Column) -> Column:
    return when(
        body.contains('"{'), regexp_replace(body, _QUOTED_OBJECT_PATTERN, "$1~")
    ).otherwise(body)


def _wrap_with_sentinel(body: Column | str) -> Column:
    """Wrap the body in a JSON array with a sentinel as the second element.

    Spark stops parsing after one JSON value and ignores trailing content. The sentinel is only reached
    if the body is exactly one value, and it contains the body's hash so that a body cannot forge it.
    """
    return concat(lit("["), body, lit(","), _build_sentinel(body), lit("]"))


def _build_sentinel(body: Column | str) -> Column:
    return concat(lit('{"seal":'), xxhash64(body).cast("string"), lit("}"))


def _has_valid_sentinel(
    values: Column, sentinel_hash: Column, body: Column | str
) -> Column:
    return equal_null(sentinel_hash, xxhash64(body)) & (array_size(values) == 2)


def _evaluate_once(expr: Column, func) -> Column:
    """Apply ``func`` to an expensive expression, evaluating it once however often ``func`` references it."""
    return transform(array(expr), func)[0]
