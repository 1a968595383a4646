"""Persist fitted models and their evaluation metrics for later scoring."""

import json
import logging
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from stashlens.sources.files import Location
from stashlens.sources.versions import VersionStore

logger = logging.getLogger(__name__)

Metrics = dict[str, float | None]


class StoredModel:
    """The latest published version of a Spark ML pipeline and its ``measures.json``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = VersionStore(spark, path)

    def save(self, model: PipelineModel, metrics: Metrics) -> None:
        def write_version(version_dir: str) -> None:
            model.save(f"{version_dir}/pipeline")
            self._measures_file(version_dir).create_text(json.dumps(metrics, indent=2))

        saved_path = self._versions.add(write_version)
        logger.info("Stored the model at %s with measures %s", saved_path, metrics)

    def load(self) -> PipelineModel:
        return PipelineModel.load(f"{self._versions.current_folder()}/pipeline")

    def measures(self) -> Metrics:
        return json.loads(
            self._measures_file(self._versions.current_folder()).read_text()
        )

    def _measures_file(self, version_dir: str) -> Location:
        return Location(self._spark, f"{version_dir}/measures.json")


def save_parameters(spark: SparkSession, path: str, model: object) -> None:
    """Publish a model that is a dataclass of numbers as ``parameters.json``."""
    params_json = json.dumps(asdict(model), indent=2)
    saved_path = VersionStore(spark, path).add(
        lambda version_dir: Location(
            spark, f"{version_dir}/parameters.json"
        ).create_text(params_json)
    )
    logger.info("Stored %s at %s", model, saved_path)
