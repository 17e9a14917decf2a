"""Persist each model's evaluation metrics on held-out data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from hopgauge.functions import literal
from hopgauge.store import Store, Table

log = logging.getLogger(__name__)

MODEL_QUALITY = Table(
    "model_quality",
    {"load_no": "int", "model": "string", "metric": "string", "value": "double"},
    rebalance=False,
)


def report_quality(
    store: Store, model: str, metrics: DataFrame
) -> dict[str, float | None]:
    """Store, log and return ``metrics``, a single row with one column per metric."""
    with store.load() as load:
        rows = metrics.unpivot([], metrics.columns, "metric", "value").selectExpr(
            "*", f"{literal(model)} AS model", f"{load.receipt.number} AS load_no"
        )
        written = load.append(MODEL_QUALITY, rows)
    metric_values = dict(written.read().select("metric", "value").collect())
    log.info("%s on held-out data: %s", model, metric_values)
    return metric_values
