"""Persist fitted models as JSON on shared storage for reuse in later refreshes."""

from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession

from cohortmill.sources.journal import Journal


def save_model(spark: SparkSession, model_dir: str, model: Any) -> None:
    """Save a model's fields to ``model_dir`` without overwriting earlier versions."""
    Journal(spark, model_dir).append(asdict(model))


def load_fields(spark: SparkSession, model_dir: str) -> dict[str, Any]:
    """Load the fields of the most recently saved model."""
    fields = Journal(spark, model_dir).last()
    if fields is None:
        raise LookupError(f"no model has been saved in {model_dir}")
    return fields
