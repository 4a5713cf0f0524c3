"""Versioned storage for fitted models and their metrics. A refit adds a version and never overwrites one."""

import logging
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricewatch.sources.versioned import SnapshotTable, publish_snapshot

log = logging.getLogger(__name__)


def save_model(spark: SparkSession, model: PipelineModel, output_dir: str) -> None:
    """Save a new model version, and mark it as current only after the save succeeds."""
    version = uuid4().hex[:12]
    model.save(f"{output_dir}/models/{version}")
    publish_snapshot(
        spark.range(1, numPartitions=1).select(lit(version).alias("version")),
        f"{output_dir}/current_model",
    )


def load_model(spark: SparkSession, output_dir: str) -> PipelineModel:
    version = (
        SnapshotTable(spark, f"{output_dir}/current_model").read().first()["version"]
    )
    return PipelineModel.load(f"{output_dir}/models/{version}")


def report_scores(scores: DataFrame, output_dir: str) -> None:
    """Store and log a model's single row of evaluation metrics."""
    log.info(
        "Scores in %s: %s",
        output_dir,
        publish_snapshot(scores, f"{output_dir}/scores").first().asDict(),
    )


def read_scores(spark: SparkSession, output_dir: str) -> dict:
    return SnapshotTable(spark, f"{output_dir}/scores").read().first().asDict()
