"""Answering a stream of prediction requests with the saved churn model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlake.ml.serving import score_requests
from orderlake.streaming.sinks import appending_writer


def start_request_scoring(model: PipelineModel, requests: DataFrame, answers_path: str,
                          checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Answer every request once: the model is loaded once by the caller and
    applied to each micro-batch; answers are appended per batch, replaced if a
    batch is retried, and the checkpoint skips answered requests on restart."""
    answers = score_requests(model, requests)
    stream = (answers.writeStream.outputMode("append")
              .foreachBatch(appending_writer(answers_path))
              .option("checkpointLocation", checkpoint))
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="10 seconds")
    return stream.start()
