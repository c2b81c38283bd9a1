"""Read and write model artifacts: the trained model, and the ``scores`` and ``report`` tables for held-out data."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from doorstep.sinks.warehouse import Warehouse


def save_model(model: PipelineModel, model_dir: str) -> None:
    """Save the model, overwriting any existing one."""
    model.write().overwrite().save(f"{model_dir}/model")


def load_model(model_dir: str) -> PipelineModel:
    return PipelineModel.load(f"{model_dir}/model")


def save_scores(scores: DataFrame, model_dir: str) -> DataFrame:
    """Save the predictions for the held-out data and return the saved table."""
    return Warehouse(scores.sparkSession, model_dir).replace_table(scores, "scores")


def save_report(report: DataFrame, model_dir: str) -> None:
    """Save the evaluation metrics, overwriting any existing report."""
    Warehouse(report.sparkSession, model_dir).replace_table(report, "report")


def read_report(spark: SparkSession, model_dir: str) -> DataFrame:
    return Warehouse(spark, model_dir).scan_table("report")
