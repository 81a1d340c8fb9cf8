"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the data directory containing the labels and the benchmark. Each result is checkpointed as
Parquet in the shared scratch directory to avoid recomputation.

All stages except the last preserve the input columns. Every stage treats null text as empty, drops
rows with a null ``doc_id``, deduplicates by ``doc_id``, and returns an empty result for empty
input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starloom.llm.decontamination import drop_contaminated
from starloom.llm.lines import remove_repeated_lines
from starloom.llm.packing import pack_documents
from starloom.llm.queries import training_labels
from starloom.llm.simhash import drop_near_duplicates
from starloom.llm.toxicity import drop_toxic, fit_toxicity
from starloom.sources.catalog import read_table
from starloom.sources.storage import Workspace


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in the data directory."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir, "toxic")
    )
    return drop_toxic(docs, model)


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first copy of each repeated run of lines and recompute ``n_chars``. Drops no documents."""
    cleaned_df = remove_repeated_lines(docs)
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster. Documents with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with substituted values.

    Line deduplication may leave only the first and last line of an item, so short fragments also match.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window=6, min_words=8
    )


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Assign each document chunk, with its token ids, to a position in a 2,048-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_items),
    ("best_fit_packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the output of the final stage."""
    docs = read_table(spark, sf_dir, "documents")
    workspace = Workspace(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(workspace / name)
        docs = spark.read.schema(result_df.schema).parquet(workspace / name)
    return docs
