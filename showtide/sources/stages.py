"""Parquet stages: the datasets passed between pipeline jobs.

A stage is complete once its metadata file exists next to the data. The file is written last and deleted first on
overwrite, so downstream jobs never mistake the partial output of an interrupted job for a complete stage.
External datasets have no metadata file. They count as complete if they have a `_SUCCESS` marker or are flagged `given`.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable
from copy import copy
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from showtide.sources import files, scratch

log = logging.getLogger(__name__)

_METADATA_FILE = "_stage.json"


class MissingStageError(FileNotFoundError):
    """Raised when a required stage has not been completed by an upstream job."""


@dataclass(frozen=True)
class Stage:
    """A pipeline dataset stored in one Parquet directory.

    A `recipe` is the stage's cache key: any JSON-serializable value describing the settings and input versions used
    to build it. A restarted job skips stages whose recipe has not changed.
    """

    spark: SparkSession
    path: str
    given: bool = False

    def read(self) -> DataFrame:
        """Read the stage, raising `MissingStageError` if it is incomplete."""
        return self.spark.read.schema(
            StructType.fromJson(self._record()["schema"])
        ).parquet(self.path)

    def write(
        self,
        df: DataFrame,
        recipe: object = None,
        get_metrics: Callable[[], dict] = dict,
    ) -> DataFrame:
        """Overwrite the stage and read it back. `get_metrics` runs after the write; its result is saved as metadata."""
        if self.given:
            raise PermissionError(
                f"{self.path} was given as an input, and no job overwrites it"
            )
        df.write.mode("overwrite").parquet(self.path)
        metadata = {
            "version": uuid.uuid4().hex,
            "recipe": _hash_recipe(recipe),
            "facts": get_metrics(),
            "schema": df.schema.jsonValue(),
        }
        files.write_json(
            self.spark, files.join_path(self.path, _METADATA_FILE), metadata
        )
        return self.spark.read.schema(df.schema).parquet(self.path)

    def is_current(self, recipe: object) -> bool:
        """Return whether the stage is complete and was built from `recipe`. Always False if `recipe` is None."""
        metadata = files.read_json(
            self.spark, files.join_path(self.path, _METADATA_FILE)
        )
        return (
            recipe is not None
            and metadata is not None
            and metadata["recipe"] == _hash_recipe(recipe)
        )

    def ensure(self, recipe: object, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the stage if it is up to date, otherwise rebuild it."""
        if self.is_current(recipe):
            log.info("Keeping the finished stage %s", self.path)
            return self.read()
        return self.write(build(), recipe)

    @property
    def is_finished(self) -> bool:
        markers = (
            [self.path]
            if self.given
            else [
                files.join_path(self.path, name)
                for name in (_METADATA_FILE, "_SUCCESS")
            ]
        )
        return any(files.exists(self.spark, marker) for marker in markers)

    @property
    def version(self) -> str:
        """An identifier that changes on every write. Downstream stages include it in their recipe."""
        return self._record()["version"]

    @property
    def facts(self) -> dict:
        """The metrics recorded when the stage was written."""
        return self._record()["facts"]

    def _record(self) -> dict:
        metadata = files.read_json(
            self.spark, files.join_path(self.path, _METADATA_FILE)
        )
        if metadata is not None:
            return metadata
        if not self.is_finished:
            raise MissingStageError(
                f"No finished stage at {self.path}; run the job that writes it first"
            )
        schema = self.spark.read.parquet(self.path).schema.jsonValue()
        return {
            "version": files.fingerprint(self.spark, [self.path]),
            "facts": {},
            "schema": schema,
        }


class Workspace:
    """A pipeline's output directory and the layout of its stages and artifacts.

    `train` and `validation` override the corresponding stages with externally written Parquet files or directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        train: str | None = None,
        validation: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = str(root)
        self.airings = self.stage("interim/parsed_airings")
        self.views = self.stage("interim/parsed_views")
        self.matched = self.stage("interim/matched")
        self.train = (
            Stage(spark, train, given=True) if train else self.stage("interim/train")
        )
        self.validation = (
            Stage(spark, validation, given=True)
            if validation
            else self.stage("interim/validation")
        )
        self.interactions = self.stage("interim/interactions")
        self.pool = self.stage("interim/pool")
        self.unreadable_views = self.stage("unreadable/views")
        self.unreadable_airings = self.stage("unreadable/airings")
        self.popularity = self.stage("popularity")
        self.ranker_features = self.features("ranker")
        self.show_vectors = self.features("ranker_show_vectors")
        self.ranked = self.stage("ranked")
        self.ranker_path = self.path("models/ranker")
        self.submission_path = self.path("submission")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Workspace":
        """Create a workspace in shared scratch space that is deleted when the application exits."""
        return cls(spark, scratch.new_scratch_path(spark, "workspace"))

    def phase(self, name: str) -> "Workspace":
        """Return a workspace under `name` for one training phase. Phases share show vectors and the submission path."""
        workspace = Workspace(self.spark, self.path(name))
        workspace.show_vectors, workspace.submission_path = (
            self.features("phase_show_vectors"),
            self.submission_path,
        )
        return workspace

    def submitting_as(self, name: str) -> "Workspace":
        """Return a copy of this workspace with a separate output directory for the named submission."""
        workspace = copy(self)
        workspace.submission_path = self.path(f"submissions/{name}")
        return workspace

    def path(self, name: str) -> str:
        return files.join_path(self.root, name)

    def stage(self, name: str) -> Stage:
        return Stage(self.spark, self.path(name))

    def candidates(self, source: str) -> Stage:
        return self.stage(f"candidates/{source}")

    def features(self, name: str) -> Stage:
        return self.stage(f"features/{name}")

    def record_run(
        self, job_name: str, settings: dict, results_df: DataFrame
    ) -> DataFrame:
        """Save a run's settings and results to a new directory under `runs`, and return the stored results."""
        run_dir = f"runs/{job_name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        files.write_json(self.spark, self.path(f"{run_dir}/settings.json"), settings)
        return self.stage(f"{run_dir}/results").write(results_df)


def _hash_recipe(recipe: object) -> str:
    return hashlib.sha256(
        json.dumps(recipe, sort_keys=True, default=str).encode()
    ).hexdigest()
