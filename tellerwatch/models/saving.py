"""Save and load fitted models. Each save adds a version, so running scorers are unaffected."""

import dataclasses
from typing import TypeVar

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from tellerwatch.sources.folders import Folder
from tellerwatch.sources.tables import commit, get_latest_version

Fitted = TypeVar("Fitted")


def save_regression(model: LogisticRegressionModel, folder: Folder) -> None:
    staging = folder.new_child("_staging")
    model.save(staging.path)
    staging.move_to(folder / f"version={get_latest_version(folder) + 1}")


def load_regression(folder: Folder) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(
        (folder / f"version={get_latest_version(folder)}").path
    )


def save_model_params(model: object, folder: Folder) -> None:
    """Save a dataclass of numbers and lists of numbers as a single-row Parquet table."""
    params = (
        F.lit(value).alias(name) for name, value in dataclasses.asdict(model).items()
    )
    params_df = folder.spark.range(1, numPartitions=1).select(*params)
    commit(params_df, folder, f"version={get_latest_version(folder) + 1}")


def load_model_params(model_class: type[Fitted], folder: Folder) -> Fitted:
    """Load the latest version written by `save_model_params`."""
    params_df = folder.spark.read.parquet(
        (folder / f"version={get_latest_version(folder)}").path
    )
    return model_class(**params_df.first().asDict())
