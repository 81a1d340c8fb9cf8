"""Input handling shared by all document operators.

* Null text is treated as empty. Texts are never truncated, regardless of length.
* Documents are keyed by ``doc_id``. Rows with a null id are dropped, and for duplicate ids the row with the
  lexicographically greatest text is kept. Identical texts with different ids are distinct documents.
* Additional input columns never collide with an operator's internal columns, regardless of their names.
* Empty input produces an empty result with the usual schema.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.llm.arrays import bounded_slices
from starloom.operators.broadcasts import KeySet
from starloom.operators.repeats import deduplicate_by_key

# Bytes of text that a task processes at once. Its working memory is a small multiple of this.
SLICE_BYTES = 2 * 2**20

Columns = dict[str, pa.Array | np.ndarray | list]


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null ``doc_id``, preserving all columns. Only rows with duplicate ids are shuffled."""
    return deduplicate_by_key(
        docs.where(col("doc_id").isNotNull()), "doc_id", prefer=sanitized_text()
    )


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select non-null ``doc_id`` and ``text``, plus ``extra_columns``, from the deduplicated documents."""
    return deduplicate_documents(docs).select(
        col("doc_id").cast("long"), sanitized_text().alias("text"), *extra_columns
    )


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the first of ``num_folds`` folds, assigned solely by a hash of its id."""
    return crc32(col("doc_id").cast("string")) % num_folds == 0


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Group the texts into slices of about ``max_bytes`` bytes without splitting any text."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` takes one batch with a bounded amount of text and returns named columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch[by], max_bytes):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)

    return df.mapInArrow(map_batches, schema)


def join_edits(docs: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Left-join materialized ``edits_df``, which must be unique on ``doc_id`` and share no other column with ``docs``.

    When the edited ids are small enough to broadcast, documents without edits are not shuffled.
    """
    edited_ids = KeySet(edits_df.select("doc_id"), edits_df.count())
    edited_df = edited_ids.touched(docs).join(edits_df, "doc_id", "left")
    return edited_df.unionByName(edited_ids.untouched(docs), allowMissingColumns=True)
