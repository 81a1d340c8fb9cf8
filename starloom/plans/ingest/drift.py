"""Schema drift detection based on an inventory of the JSON paths and types in API payloads."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_entries,
    md5,
    regexp_replace,
    unhex,
    when,
)

from starloom.functions.logic import first_matching_label
from starloom.plans.ingest.payload import successful_responses, explode_results
from starloom.schemas import USER_JSON_PATHS
from starloom.sources.catalog import read_table
from starloom.sources.storage import materialize

# One pass covers a typical record. More deeply nested records need additional passes.
_LEVELS_PER_PASS = 3

_JSON_STRING_CHARS = r'(?:[^"\\]++|\\.)*+'
_JSON_TOKEN_PATTERN = (
    rf'("{_JSON_STRING_CHARS}"\s*+:)|("){_JSON_STRING_CHARS}(")|-?([0-9])[0-9.eE+-]*+'
)


def count_json_paths(records: DataFrame) -> DataFrame:
    """Count the JSON documents in ``record`` by ``run_date``, ``path`` and ``json_type``, at any nesting depth."""
    # Empty the strings and truncate numbers to one digit, so that records with the same structure
    # group together and a value's first character identifies its type.
    normalized_json = regexp_replace("record", _JSON_TOKEN_PATTERN, "$1$2$3$4")
    pending = (
        records.groupBy("run_date", normalized_json.alias("object"))
        .agg(count("*").alias("records"))
        .withColumns(
            {"outline": unhex(md5("object")), "path": lit(None).cast("string")}
        )
    )
    pass_results = []
    while True:
        nodes = pending.withColumn("json_type", lit(None).cast("string"))
        for _ in range(_LEVELS_PER_PASS):
            nodes = _expand_objects(nodes)
        pass_results.append(materialize(nodes.filter(isnotnull("json_type"))))
        pending = pass_results[-1].filter(isnotnull("object"))
        if pending.isEmpty():
            break
    # A record can yield the same path more than once, through a duplicate key or a key containing a dot.
    distinct_paths = (
        reduce(DataFrame.unionByName, pass_results).drop("object").distinct()
    )
    return distinct_paths.groupBy("run_date", "path", "json_type").agg(
        F.sum("records").alias("records")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily records by JSON path and type, with the first-seen date and whether the path maps to a column."""
    inventory = count_json_paths(
        explode_results(
            successful_responses(read_table(spark, data_dir, "api_responses"))
        )
    )
    return inventory.withColumns(
        {
            "first_run_date": F.min("run_date").over(
                Window.partitionBy("path", "json_type")
            ),
            "mapped": col("path").isin(*USER_JSON_PATHS.values()),
        }
    )


def _expand_objects(nodes: DataFrame) -> DataFrame:
    """Add a child node for each member of a node's ``object``, keeping the parent with its ``object`` set to null."""
    members = coalesce(map_entries(from_json("object", "map<string, string>")), array())
    is_parent = isnull("member")
    value = col("member.value")
    return nodes.withColumn(
        "member", explode(array_prepend(members, lit(None)))
    ).select(
        "run_date",
        "outline",
        when(is_parent, col("path"))
        .otherwise(concat_ws(".", "path", "member.key"))
        .alias("path"),
        when(is_parent, col("json_type"))
        .otherwise(_json_type(value))
        .alias("json_type"),
        when(value.startswith("{"), value).alias("object"),
        "records",
    )


def _json_type(normalized_value: Column) -> Column:
    type_conditions = {
        "null": normalized_value.isNull(),
        "string": normalized_value == "",
        "object": normalized_value.startswith("{"),
        "array": normalized_value.startswith("["),
        "boolean": normalized_value.isin("true", "false"),
    }
    return first_matching_label(type_conditions, otherwise="number")
