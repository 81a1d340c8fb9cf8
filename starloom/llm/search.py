"""Exact top-k inner product search, using branch-and-bound over a columnar layout (de Vries et al., 2002).

Candidates are stored by dimension. A query's scores are accumulated one block of dimensions at a
time, starting with its largest-magnitude components. The contribution of the remaining dimensions is
bounded by the product of the two vectors' residual norms. After each block, the top candidates are
scored in full, any candidate that cannot reach the k-th best of those scores is pruned, and the rest
are compacted so that later blocks scan only them. Vectors are integers, so all sums are exact.

Queries and candidates are both hash-partitioned into blocks of bounded size, and each pair of blocks is a task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from starloom.llm.arrays import lengths_to_segment_ids, concat_ranges

BLOCK_DIMENSIONS = 8
# After each block, the top _LEADERS * k candidates are scored in full to set the pruning threshold.
_LEADERS = 8


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)`` as a long.

    Returns null if the vector is null, if a component is null or not finite, or if the squared norm
    would overflow a long, since a score could then overflow too.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    sq_norm = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    return when(sq_norm < 2.0**63, transform(scaled, lambda x: floor(x)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    query_block_size: int = 8_192,
    candidate_block_size: int = 8_192,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and a ``vector`` from :func:`quantize`. Candidates with the query's own id are
    excluded, and ties go to the smaller id. Rows with a null id or vector are dropped, duplicate ids keep
    the greatest vector, and shorter or empty vectors are zero-padded. A query returns all candidates if
    there are fewer than ``k``, and no rows if there are none.
    """
    queries = _clean_vectors(queries)
    candidates = _clean_vectors(candidates)
    n_query_blocks = queries.count() // query_block_size + 1
    n_candidate_blocks = candidates.count() // candidate_block_size + 1

    def hash_to_block(n_blocks: int) -> Column:
        return pmod(F.hash("vec_id"), lit(n_blocks))

    def explode_blocks(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(query_table, candidate_table, k)

    keys = ["query_block", "candidate_block"]
    query_blocks = queries.select(
        "*", hash_to_block(n_query_blocks), explode_blocks(n_candidate_blocks)
    ).toDF("vec_id", "vector", *keys)
    candidate_blocks = candidates.select(
        "*", explode_blocks(n_query_blocks), hash_to_block(n_candidate_blocks)
    ).toDF("vec_id", "vector", *keys)
    matches = query_blocks.groupBy(*keys).cogroup(candidate_blocks.groupBy(*keys))
    matches = matches.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    non_null = vectors.select(col("vec_id").cast("long"), "vector").dropna()
    return non_null.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def prune_candidates(
    query: np.ndarray,
    candidates: np.ndarray,
    sq_norms: np.ndarray,
    active: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """After each block of dimensions, yield the ``active`` indices that may reach the top k and their partial scores.

    ``candidates`` has shape (dimensions, candidates), and ``sq_norms`` holds their squared norms.
    """
    # The bounds are floats, so use a tolerance that covers rounding error at any integer magnitude.
    tolerance = 1e-12 * np.sqrt(float(query @ query) * float(sq_norms.max(initial=0)))
    scores = np.zeros(len(active), np.int64)
    sq_norms = sq_norms[active]
    query_sq_norm = query @ query
    threshold = -np.inf
    for dims in np.argsort(-np.abs(query)).reshape(-1, BLOCK_DIMENSIONS):
        values = (
            candidates[dims].take(active, 1)
            if 2 * len(active) > candidates.shape[1]
            else candidates[dims[:, None], active]
        )
        scores = scores + np.einsum("d,dc->c", query[dims], values)
        sq_norms = sq_norms - np.einsum("dc,dc->c", values, values)
        query_sq_norm = query_sq_norm - query[dims] @ query[dims]
        if len(active) > k:
            top_idx = np.argpartition(-scores, min(_LEADERS * k, len(active)) - 1)[
                : _LEADERS * k
            ]
            threshold = max(
                threshold,
                np.sort(query @ candidates[:, active[top_idx]])[-k] - tolerance,
            )
            keep_idx = np.flatnonzero(
                scores + np.sqrt(float(query_sq_norm) * sq_norms) >= threshold
            )
            active = active[keep_idx]
            scores = scores[keep_idx]
            sq_norms = sq_norms[keep_idx]
        yield active, scores


def _search_block(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    query_ids = query_table["vec_id"].to_numpy()
    candidate_ids = candidate_table["vec_id"].to_numpy()
    queries, candidates = np.hsplit(
        _transpose_and_pad(pa.concat_tables([query_table, candidate_table])["vector"]),
        [len(query_ids)],
    )
    sq_norms = np.einsum("dc,dc->c", candidates, candidates)
    matches = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(query_ids, queries.T, strict=True):
        *_, (active, scores) = prune_candidates(
            query, candidates, sq_norms, np.flatnonzero(candidate_ids != query_id), k
        )
        top_idx = np.lexsort((candidate_ids[active], -scores))[:k]
        matches.append(
            np.stack(
                [
                    np.full(len(top_idx), query_id),
                    candidate_ids[active[top_idx]],
                    scores[top_idx],
                ]
            )
        )
    return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])


def _transpose_and_pad(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return a (dimensions, vectors) matrix, with dimensions zero-padded to a multiple of ``BLOCK_DIMENSIONS``."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    n_blocks = max(1, -(-int(lengths.max()) // BLOCK_DIMENSIONS))
    matrix = np.zeros((n_blocks * BLOCK_DIMENSIONS, len(vectors)), np.int64)
    matrix[concat_ranges(0, lengths), lengths_to_segment_ids(lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix
