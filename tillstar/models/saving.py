"""Persistence for trained models."""

from __future__ import annotations

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from tillstar.sources.storage import ScratchFolder


def save_model(spark: SparkSession, model: MLWritable, model_dir: str | None) -> None:
    """Save a model to a new directory. An existing model is never overwritten."""
    model.save(model_dir or f"{ScratchFolder(spark).uri}/model")
