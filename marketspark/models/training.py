"""Shared model utilities: time-based splits, model persistence and reproducible predictions."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from marketspark.functions.times import clock_time
from marketspark.functions.values import ColumnOrName
from marketspark.sources.files import HadoopFileSystem

# Models are trained on data before this date and evaluated on data from this date onwards.
TRAINING_CUTOFF = "2023-09-01"


def is_before(timestamp_col: str, cutoff: str) -> Column:
    """Return whether the timestamp is before the cutoff. Null timestamps evaluate to false."""
    return coalesce(col(timestamp_col) < clock_time(cutoff), lit(False))


def round_prediction(prediction: ColumnOrName) -> Column:
    """Round a prediction to remove floating-point noise caused by task completion order."""
    return F.round(prediction, 6)


class ModelStore:
    """Versioned storage for one model, in numbered directories that are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files = HadoopFileSystem(spark, path)

    def save(self, model: PipelineModel) -> None:
        latest_version = max(
            (int(name.partition("-")[0]) for name in self._versions()), default=0
        )
        version_dir = f"{self.path}/{latest_version + 1:09d}-{model.uid}"
        model.save(version_dir)
        self._files.touch(f"{version_dir}/_SUCCESS")

    def load(self) -> PipelineModel:
        """Load the latest successfully saved version, to score new rows without retraining."""
        for version in reversed(self._versions()):
            if self._files.exists(f"{self.path}/{version}/_SUCCESS"):
                return PipelineModel.load(f"{self.path}/{version}")
        raise FileNotFoundError(f"no finished model in {self.path}")

    def _versions(self) -> list[str]:
        names = self._files.names_in(self.path)
        return [name for name in names if name.partition("-")[0].isdigit()]
