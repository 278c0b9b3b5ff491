"""Score review files as they arrive and maintain a running confusion matrix for the model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.models.stand_ins import word_count_sentiment
from tidemill.operators.inference import Loader
from tidemill.operators.metrics import confusion_matrix
from tidemill.plans.sentiment import LABELS, score_snippets, snippets_of
from tidemill.sources.log_store import LogStore, create_temp_log_store
from tidemill.streaming.replay import (
    AVAILABLE_NOW_TRIGGER,
    replay_table,
    start_foreach_batch,
)


def maintain_sentiment(
    review_files_df: DataFrame,
    model: Loader,
    store: LogStore,
    trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append each scored snippet to ``scored_snippets`` exactly once and update ``confusion_matrix`` per batch."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        matrix_df = confusion_matrix(
            store.append("scored_snippets", batch_df, batch_id), "label", LABELS
        )
        if store.exists("confusion_matrix", before=batch_id):
            combined_df = matrix_df.unionByName(
                store.read("confusion_matrix", before=batch_id)
            )
            matrix_df = combined_df.groupBy("label", "prediction").agg(
                F.sum("n").alias("n")
            )
        store.replace("confusion_matrix", matrix_df, batch_id)

    scored_df = score_snippets(snippets_of(review_files_df), model)
    return start_foreach_batch(
        scored_df, write_batch, store, "scored_snippets", trigger
    )


def sentiment_scoring_stream(
    spark: SparkSession, input_dir: str, model: Loader = word_count_sentiment
) -> DataFrame:
    """Stream the review files through a pretrained model and return its confusion matrix."""
    store = create_temp_log_store(spark)
    maintain_sentiment(
        replay_table(spark, input_dir, "review_files"), model, store
    ).awaitTermination()
    return store.read("confusion_matrix")
