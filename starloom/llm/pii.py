"""Pseudonymise personal data (PII) with keyed surrogates while keeping the text natural to read.

Each entity maps to one surrogate across the corpus, regardless of formatting, which preserves
referential integrity. No two entities share a surrogate, and no surrogate matches a real entity in the
corpus. Both constraints are checked with joins over all entities, and colliding surrogates are regenerated.
"""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from starloom.llm.corpus import Columns, map_slices, select_texts, join_edits
from starloom.llm.entities import (
    ANY_CUE,
    NAME_KINDS,
    UNGENDERED,
    Mention,
    find_mentions,
)
from starloom.llm.surrogates import generate_surrogate, format_surrogate
from starloom.llm.words import python_values
from starloom.operators.broadcasts import KeySet
from starloom.operators.skew import salted_join
from starloom.sources.storage import ScratchTables, materialize

_ENTITY = ["pool", "value"]
_CLAIM = ["pool", "surrogate"]
_MENTION_SCHEMA = "doc_id long, start int, stop int, kind string, value string"


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Return each document's ``doc_id``, pseudonymised ``text`` and surrogate spans (``replacements``).

    Names, emails, phone numbers, IP addresses, card, bank and social security numbers, and secrets are
    replaced with surrogates of the same type, gender, script and format. The output is deterministic for
    a given key and corpus. Null text becomes an empty string. Rows with a null id are dropped, rows are
    deduplicated by id, and empty input returns no rows.
    """
    texts = select_texts(docs)
    with ScratchTables(docs.sparkSession, "pii") as scratch:
        mentions = scratch.keep(
            map_slices(texts, _extract_mentions, _MENTION_SCHEMA)
        ).withColumn("pool", _entity_namespace())
        surrogates = assign_surrogates(mentions, key, scratch)
        edit = struct("start", "stop", "kind", "surrogate")
        resolved = salted_join(
            mentions, surrogates, _ENTITY, "inner", ["doc_id", "start"]
        )
        edits = materialize(
            resolved.groupBy("doc_id").agg(
                sort_array(collect_list(edit)).alias("edits")
            )
        )
    schema = "doc_id long, text string, replacements array<struct<start: int, stop: int, kind: string>>"
    return map_slices(join_edits(texts, edits), _rewrite, schema)


def assign_surrogates(
    mentions: DataFrame, key: bytes, scratch: ScratchTables
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``pool``, ``value``) pair.

    On a collision, the smallest value keeps the surrogate and the others retry. A name seen with several
    kinds uses its most frequent ``kind``, and is treated as ungendered only if no mention indicates a gender.
    """

    @arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        entities = zip(*map(python_values, (kinds, values, attempts)), strict=True)
        return pa.array(
            [generate_surrogate(key, *entity) for entity in entities], pa.string()
        )

    most_common_kind = max_by(
        "kind", struct(col("kind") != UNGENDERED, "count", "kind")
    ).alias("kind")
    pending = scratch.keep(
        mentions.groupBy(*_ENTITY, "kind")
        .count()
        .groupBy(*_ENTITY)
        .agg(most_common_kind)
    )
    reserved = pending.select("pool", col("value").alias("surrogate"))
    assigned = []
    for attempt in count():
        candidates = scratch.keep(
            pending.withColumn(
                "surrogate", generate_candidates("kind", "value", lit(attempt))
            )
        )
        n_candidates = candidates.count()
        available = candidates.join(
            KeySet(candidates.select(*_CLAIM), n_candidates).touched(reserved),
            _CLAIM,
            "left_anti",
        )
        accepted = available.groupBy(*_CLAIM).agg(F.min("value").alias("value"))
        assigned.append(scratch.keep(accepted))
        if assigned[-1].count() == n_candidates:
            return reduce(DataFrame.union, assigned)
        pending = candidates.join(assigned[-1], _ENTITY, "left_anti")
        reserved = reserved.union(assigned[-1].select(*_CLAIM))


def _entity_namespace() -> Column:
    """Return the namespace (``pool``) within which a value identifies a single entity.

    All name kinds share one namespace, because a surname in one text can be a given name in another.
    """
    return when(col("kind").isin(*NAME_KINDS), "name").otherwise(col("kind"))


def _extract_mentions(batch: pa.RecordBatch) -> Columns:
    candidates = batch.filter(pc.match_substring_regex(batch["text"], ANY_CUE))
    matches = [find_mentions(text) for text in python_values(candidates["text"])]
    columns = {
        name: [getattr(mention, name) for mentions in matches for mention in mentions]
        for name in Mention._fields
    }
    return {
        "doc_id": np.repeat(
            candidates["doc_id"].to_numpy(), np.fromiter(map(len, matches), np.int64)
        ),
        **columns,
    }


def _rewrite(batch: pa.RecordBatch) -> Columns:
    texts, replacements = zip(
        *map(_apply_edits, python_values(batch["text"]), batch["edits"].to_pylist()),
        strict=True
    )
    return {"doc_id": batch["doc_id"], "text": texts, "replacements": replacements}


def _apply_edits(text: str, edits: list[dict] | None) -> tuple[str, list[dict]]:
    parts, replacements, cursor, shift = [], [], 0, 0
    for start, stop, kind, surrogate in map(dict.values, edits or ()):
        formatted = format_surrogate(kind, surrogate, text[start:stop])
        parts += [text[cursor:start], formatted]
        replacements.append(
            {
                "start": start + shift,
                "stop": start + shift + len(formatted),
                "kind": kind,
            }
        )
        cursor = stop
        shift = shift + len(formatted) - (stop - start)
    return "".join([*parts, text[cursor:]]), replacements
