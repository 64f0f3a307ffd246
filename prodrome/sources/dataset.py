"""Access to a job's input tables, catalogs and models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodrome.defaults import COMPOSITION, MODEL_FAMILIES
from prodrome.models import Model
from prodrome.models.catalogs import BINARY, ConditionCatalog, EvidenceCatalog
from prodrome.models.linear import LinearModel
from prodrome.runtime import collect_bounded, spread
from prodrome.sources.catalogs import (
    MAX_CATALOG_ROWS,
    collect_conditions,
    collect_evidences,
)
from prodrome.sources.files import HadoopFileSystem, fingerprint_files
from prodrome.sources.model_store import ModelSource, ModelStore, ReleasedModels
from prodrome.sources.store import VersionedStore, resolve_latest_path
from prodrome.sources.tables import (
    SAMPLE,
    SCHEMAS,
    read_table,
    stream_table,
    table_path,
)


@dataclass(frozen=True)
class InputConfig:
    """A data directory with optional overrides for its contents.

    ``models_dir`` is a training job's ``models`` directory, used instead of the released models. ``scope``
    overrides the catalog's list of diseases that get a classifier. ``tables`` maps table names to other
    Parquet paths or to tables stored by a job, so that one job's output can be another's input.
    Multiple paths, such as the verdicts of two runs, are read as one table. A ``sampled_patients`` table
    replaces the split it was sampled from.
    """

    data_dir: str
    models_dir: str | None = None
    scope: Sequence[str] | None = None
    tables: Mapping[str, str | Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := set(self.tables).difference(SCHEMAS):
            raise ValueError(f"unknown tables: {sorted(unknown)}")

    @classmethod
    def of(cls, source: Source) -> InputConfig:
        return source if isinstance(source, InputConfig) else cls(str(source))


# Every job's argument after the SparkSession: a data directory path or an ``InputConfig``.
Source = str | InputConfig


class Dataset:
    """The tables, catalogs and stored models of a source. Catalogs are collected and size-checked once, then cached."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.inputs = InputConfig.of(source)

    def paths(self, name: str) -> list[str]:
        """Return a table's input paths, resolving versioned tables to their latest version."""
        override = self.inputs.tables.get(name)
        if override is None:
            return [table_path(self.inputs.data_dir, name)]
        return [
            resolve_latest_path(self.spark, path)
            for path in (override if isinstance(override, list | tuple) else [override])
        ]

    def origin(self, *names: str) -> dict:
        """Return lineage metadata: the paths and fingerprint of the catalogs, the named tables and any overrides."""
        input_tables = {
            "evidence_catalog",
            "condition_catalog",
            *names,
            *self.inputs.tables,
        }
        paths = [path for name in sorted(input_tables) for path in self.paths(name)]
        return {"paths": paths, "files": fingerprint_files(self.spark, paths)}

    def model_origin(self) -> dict:
        """Return lineage metadata for the stored models, in the same format as ``origin``."""
        if models_dir := self.inputs.models_dir:
            return {
                "paths": [models_dir],
                "files": fingerprint_files(self.spark, [models_dir]),
            }
        return self.origin("model_weights", "model_trees")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, name, *self.paths(name))

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        path, *extra_paths = self.paths(name)
        if extra_paths:
            raise ValueError(f"a stream reads {name} from one folder")
        return stream_table(self.spark, name, path, files_per_batch)

    def spread(self, name: str, key: str = "patient_id") -> DataFrame:
        """Read a table, partitioned for expensive per-row processing."""
        return spread(self.table(name), key)

    def patients(self, split: str | None = None) -> DataFrame:
        """Return the patients in ``split``, or all patients if it is None."""
        return (
            self._patients
            if split is None
            else self._patients.filter(F.col("data_split") == split)
        )

    def records(self, split: str | None = None) -> DataFrame:
        """Return the same rows as ``patients``, partitioned for jobs that unpack their list columns."""
        return spread(self.patients(split), "patient_id")

    def visits(self) -> DataFrame:
        """Return the consultations, partitioned for interview and encoding jobs."""
        return self.spread("consultations", "consultation_id")

    def questions(self) -> DataFrame:
        """Return the evidence catalog rows for binary (yes/no) questions."""
        return self.table("evidence_catalog").filter(F.col("data_type") == BINARY)

    @cached_property
    def _patients(self) -> DataFrame:
        if SAMPLE not in self.inputs.tables:
            return self.table("patients")
        sample = self.table(SAMPLE)
        splits = collect_bounded(
            sample.select("data_split").distinct(),
            MAX_CATALOG_ROWS,
            "the list of sampled splits",
        )
        return (
            self.table("patients")
            .filter(~F.col("data_split").isin(splits["data_split"].to_pylist()))
            .union(sample)
        )

    @cached_property
    def evidences(self) -> EvidenceCatalog:
        return collect_evidences(self.table("evidence_catalog"))

    @cached_property
    def conditions(self) -> ConditionCatalog:
        catalog = collect_conditions(self.table("condition_catalog"))
        return (
            catalog
            if self.inputs.scope is None
            else catalog.with_scope(self.inputs.scope)
        )

    @property
    def scope(self) -> tuple[str, ...]:
        return self.conditions.scope

    @cached_property
    def models(self) -> ModelSource:
        models_dir = self.inputs.models_dir
        if models_dir is None:
            return ReleasedModels(self.table)
        if not HadoopFileSystem(self.spark, models_dir).exists(models_dir):
            raise FileNotFoundError(f"there is no model store at {models_dir}")
        return ModelStore(VersionedStore(self.spark, models_dir), self.conditions)

    def composition(self, model_name: str = COMPOSITION) -> LinearModel:
        """Load the differential diagnosis model with the given name."""
        return self.models.composition(self.evidences, model_name)

    def classifier(self, family: str) -> Model:
        """Load one model family's classifiers for the in-scope diseases. The result may be empty."""
        return self.models.classifiers(self.evidences, self.scope, [family])[family]

    def classifiers(self, families: Sequence[str] = MODEL_FAMILIES) -> dict[str, Model]:
        """Load the classifiers for the in-scope diseases by family, omitting families that have none."""
        models = self.models.classifiers(self.evidences, self.scope, families)
        return {family: model for family, model in models.items() if model.diseases}
