"""Storage and loading of fitted models.

Every model is stored as a plain table with one row per weight or tree node. Released and newly trained
models share this format, so scoring and explanation jobs work with either.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodrome.defaults import COMPOSITION, MODEL_FAMILIES, GRADIENT_BOOST, LOGISTIC
from prodrome.models import Model
from prodrome.models.catalogs import ConditionCatalog, EvidenceCatalog
from prodrome.models.linear import LinearModel
from prodrome.models.trees import TreeModel
from prodrome.runtime import collect_bounded, create_local_dataframe
from prodrome.sources.store import VersionedStore, Version
from prodrome.sources.tables import SCHEMAS

# Subdirectory of the output directory where training jobs save their models.
MODELS_FOLDER = "models"

# Limits memory use: every task gets a copy of the model, at about 40 bytes per node.
MAX_MODEL_ROWS = 20_000_000


def validate_families(families: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``families`` is empty or contains an unknown model family."""
    if not families or not set(families) <= set(MODEL_FAMILIES):
        raise ValueError(
            f"choose families from {list(MODEL_FAMILIES)}, not {list(families)}"
        )


class ModelSource(ABC):
    """Base class for sources of fitted models. In every method, ``diseases=None`` selects all available diseases."""

    @abstractmethod
    def weights(
        self, model_name: str, diseases: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the weights of a linear model in the ``model_weights`` schema."""

    @abstractmethod
    def nodes(
        self, families: Sequence[str], diseases: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the nodes of tree models in the ``model_trees`` schema."""

    def composition(
        self, catalog: EvidenceCatalog, model_name: str = COMPOSITION
    ) -> LinearModel:
        """Load the differential diagnosis model with the given name."""
        return build_linear_model(self.weights(model_name), catalog, logistic=False)

    def classifiers(
        self,
        catalog: EvidenceCatalog,
        diseases: Sequence[str] | None,
        families: Sequence[str] = MODEL_FAMILIES,
    ) -> dict[str, Model]:
        """Load the available classifiers for ``diseases``, keyed by family. A family's model may be empty."""
        validate_families(families)
        models: dict[str, Model] = {}
        if LOGISTIC in families:
            models[LOGISTIC] = build_linear_model(
                self.weights(LOGISTIC, diseases), catalog, logistic=True
            )
        if tree_families := [family for family in families if family != LOGISTIC]:
            nodes_df = self.nodes(tree_families, diseases).drop("n_samples", "impurity")
            nodes = collect_bounded(nodes_df, MAX_MODEL_ROWS, "the table of tree nodes")
            for family in tree_families:
                family_nodes = nodes.filter(pc.field("model_name") == family)
                models[family] = TreeModel.from_nodes(
                    family_nodes, boosted=family == GRADIENT_BOOST
                )
        return models


def build_linear_model(
    weights: DataFrame, catalog: EvidenceCatalog, logistic: bool
) -> LinearModel:
    """Collect ``weights`` to the driver and build a ``LinearModel`` from them."""
    weight_table = collect_bounded(
        weights.select("disease", "feature", "weight"),
        MAX_MODEL_ROWS,
        "the weight table",
    )
    return LinearModel.from_weights(weight_table, catalog, logistic)


def _filter_by_diseases(df: DataFrame, diseases: Sequence[str] | None) -> DataFrame:
    return df if diseases is None else df.filter(F.col("disease").isin(list(diseases)))


class ReleasedModels(ModelSource):
    """Models read from the ``model_weights`` and ``model_trees`` tables of a data directory."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read_table = read_table

    def weights(
        self, model_name: str, diseases: Sequence[str] | None = None
    ) -> DataFrame:
        return self._rows("model_weights", [model_name], diseases)

    def nodes(
        self, families: Sequence[str], diseases: Sequence[str] | None = None
    ) -> DataFrame:
        return self._rows("model_trees", families, diseases)

    def _rows(
        self,
        table_name: str,
        model_names: Sequence[str],
        diseases: Sequence[str] | None,
    ) -> DataFrame:
        df = self._read_table(table_name)
        return _filter_by_diseases(
            df.filter(F.col("model_name").isin(list(model_names))), diseases
        )


class ModelStore(ModelSource):
    """Versioned models written by training jobs.

    Differential diagnosis models are stored under ``<name>/`` and classifiers under ``<disease slug>/<family>/``.
    Loading by name alone returns the latest version.
    """

    def __init__(self, store: VersionedStore, conditions: ConditionCatalog):
        self.store = store
        self._conditions = conditions

    def classifier_name(self, disease: str, family: str) -> str:
        """Return the name under which a classifier is stored."""
        return f"{self._conditions.folder(disease)}/{family}"

    def classifier_version(self, disease: str, family: str) -> Version | None:
        """Return the latest completed version of a classifier, or None if there is none."""
        return self.store.find(self.classifier_name(disease, family))

    def weights(
        self, model_name: str, diseases: Sequence[str] | None = None
    ) -> DataFrame:
        if model_name == LOGISTIC:
            return self._classifier_rows("model_weights", [LOGISTIC], diseases)
        return _filter_by_diseases(self.store.read(model_name), diseases)

    def nodes(
        self, families: Sequence[str], diseases: Sequence[str] | None = None
    ) -> DataFrame:
        return self._classifier_rows("model_trees", families, diseases)

    def _classifier_rows(
        self, table_name: str, families: Sequence[str], diseases: Sequence[str] | None
    ) -> DataFrame:
        selected_diseases = self._conditions.names if diseases is None else diseases
        latest_versions = [
            self.classifier_version(disease, family)
            for family in families
            for disease in selected_diseases
        ]
        versions = [version for version in latest_versions if version]
        return (
            self.store.load(*versions)
            if versions
            else create_local_dataframe(self.store.spark, [], SCHEMAS[table_name])
        )
