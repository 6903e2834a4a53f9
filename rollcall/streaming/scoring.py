"""Streaming anomaly detection for fake or corrupted accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rollcall.models.oddness import AnomalyModel
from rollcall.sinks.store import Store
from rollcall.streaming.runtime import each_batch


def score_profiles(
    messages: DataFrame, detail: DataFrame, target: Store, unusual_share: float = 0.01
) -> DataStreamWriter:
    """Append an anomaly score for each incoming profile. The model is fitted on ``detail`` at job startup."""
    model = AnomalyModel.fit(detail, unusual_share)
    return each_batch(
        messages,
        lambda batch_df, batch: target.append(model.score_messages(batch_df), batch),
    )
