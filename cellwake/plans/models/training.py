"""Shared steps for supervised models: split, fit, save, score and evaluate."""

import logging
from functools import cached_property

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, right, when

from cellwake.sources.targets import FolderTable
from cellwake.workspace import materialize

PREDICTION_COL = "answer"

# Keys are hexadecimal, so these suffixes hold out a quarter of the labelled rows.
_TEST_SPLIT_SUFFIXES = ("0", "1", "2", "3")

_log = logging.getLogger(__name__)


def split_name(label: Column, key: Column) -> Column:
    """Assign unlabelled rows to ``guess`` and the rest to ``test`` or ``train`` by key suffix."""
    is_held_out = right(key, lit(1)).isin(*_TEST_SPLIT_SUFFIXES)
    return when(label.isNull(), "guess").when(is_held_out, "test").otherwise("train")


class ModelArtifactStore:
    """Storage for a model, its predictions (``guesses``) and its test metrics (``quality``)."""

    def __init__(self, folder: str):
        self.folder = folder

    @cached_property
    def model(self) -> PipelineModel:
        """The saved model, loaded on first access."""
        return PipelineModel.load(f"{self.folder}/model")

    def fit_and_score(self, pipeline: Pipeline, examples: DataFrame) -> DataFrame:
        """Fit on the ``train`` split, then score all examples with the saved model.

        The pipeline's label column is ``PREDICTION_COL``, a copy of ``truth`` added only to
        training rows.
        """
        examples = materialize(examples)
        train_df = examples.where(col("split_name") == "train")
        if train_df.isEmpty():
            raise ValueError("there are no labelled rows to learn from")
        pipeline.fit(train_df.withColumn(PREDICTION_COL, col("truth"))).save(
            f"{self.folder}/model"
        )
        return self.model.transform(examples)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table alongside the model and read it back."""
        table = FolderTable(df.sparkSession, f"{self.folder}/{name}", df.schema)
        table.replace(df)
        return table.read()

    def report(self, predictions: DataFrame, **metrics: Column) -> None:
        """Compute, save and log metrics for the ``test`` split."""
        test_df = predictions.where(col("split_name") == "test")
        metric_cols = (expr.alias(name) for name, expr in metrics.items())
        metrics_df = self.keep(
            "quality", test_df.agg(count("*").alias("test_rows"), *metric_cols)
        )
        _log.info("quality of %s: %s", self.folder, metrics_df.first().asDict())
