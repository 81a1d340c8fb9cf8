"""Report model evaluation metrics on held-out data."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from starloom.sources.tables import overwrite_table

log = logging.getLogger(__name__)

REPORT_NAME = "held_out_quality"


def report_metrics(folder: str, held_out: DataFrame, **metrics: Column) -> dict:
    """Compute the metrics on the held-out rows, log them and write them to the model's folder."""
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    report = (
        overwrite_table(
            held_out.agg(count("*").alias("held_out"), *agg_exprs),
            f"{folder}/{REPORT_NAME}",
        )
        .first()
        .asDict()
    )
    log.info("held-out quality of the model in %s: %s", folder, report)
    return report
