"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from starloom.sources.literals import create_arrow_dataframe

SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "ra", "si", "to", "vé", "zü"]
# Column names that collide with those the operators create.
CONFLICTING_COLUMN_NAMES = """count row runs score start length offset rank index hash line fingerprint content copies label
    host path ids piece edits component_id _wanted _key_hash _slices _salt _range _counter""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a single line of synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = {
    -7: generate_text(1, 120),
    0: None,
    1: "",
    2: " \t\n\x0b\x0c\r\n",
    3: "word",
    4: generate_text(1, 120),
    5: "\n".join(generate_text(seed, 40) for seed in range(100, 1_100)),
    6: "a" * 20_000,
    7: "Ünḯcode 漢字 😀\x00 nbsp here and İ ΟΔΟΣ\x1fend\r\n",
    8: "the " * 3_000,
    2**62: generate_text(2, 30),
}


def documents(
    spark: SparkSession, texts: dict[int, str | None] | list[str | None]
) -> DataFrame:
    """Create a documents DataFrame from the texts, spread across several partitions."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_arrow_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def make_edge_case_documents(
    spark: SparkSession, texts: dict[int, str | None]
) -> DataFrame:
    """Create a documents DataFrame, adding a duplicate row, a duplicate ID, a null ID and conflicting column names."""
    first_id = next(iter(texts))
    rows = [
        *texts.items(),
        (first_id, texts[first_id]),
        (first_id, None),
        (None, texts[first_id]),
    ]
    df = create_arrow_dataframe(spark, rows, "doc_id long, text string").withColumns(
        {
            "lang": when(col("doc_id") % 2 == 0, "en"),
            "source": when(col("doc_id") % 3 == 0, "web"),
            "n_chars": length("text").cast("long"),
            **dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("other")),
        }
    )
    return df.repartition(3)


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row for row in rows}


def load_sample_texts(spark: SparkSession, data_dir: str) -> dict[int, str | None]:
    """Load the document texts of a sample dataset, keyed by ``doc_id``."""
    return dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )


def make_labels_df(
    spark: SparkSession, labels: dict[int | None, int | None]
) -> DataFrame:
    """Create a DataFrame from a mapping of ``doc_id`` to label."""
    return create_arrow_dataframe(spark, labels.items(), "doc_id long, label int")
