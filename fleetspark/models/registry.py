"""Model registry: look up pretrained forests, trained models and aliases by name."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, Row

from fleetspark.models.base import LinearModel, Model
from fleetspark.models.forest import MAX_NODES, BoostedTrees, Forest, Node, load_forests
from fleetspark.sources import files
from fleetspark.sources.store import Store

# Metadata file saved alongside a pipeline: its model family, features and fill values.
DESCRIPTION_FILE = "description.json"


def _parse_mllib_node(
    row: Row, fill_values: dict[str, float], tree_weights: list[float] | None
) -> Node:
    """Convert a saved MLlib node to a ``Node`` with an id that is unique across trees."""
    tree_id, data = (row.treeID, row.nodeData) if "treeID" in row else (0, row)
    root_id = tree_id << 32
    is_leaf = data.leftChild < 0
    feature = list(fill_values)[data.split.featureIndex]
    if tree_weights:
        value = data.prediction * tree_weights[tree_id] * len(tree_weights)
    else:
        value = data.impurityStats[1] / (sum(data.impurityStats) or 1)
    threshold = 0.0 if is_leaf else data.split.leftCategoriesOrThreshold[0]
    left, right = (data.id, data.id) if is_leaf else (data.leftChild, data.rightChild)
    split = feature, threshold, fill_values[feature]
    return Node(
        root_id + data.id,
        root_id,
        is_leaf,
        *split,
        root_id + left,
        root_id + right,
        value,
    )


class ModelRegistry:
    """Loads models from a store, falling back to pretrained forests in an optional node table.

    Models are serialized to every task, so those with more than ``max_nodes`` nodes are rejected.
    """

    def __init__(
        self,
        store: Store,
        load_nodes: Callable[[], DataFrame | None],
        max_nodes: int = MAX_NODES,
    ):
        self.store = store
        self._nodes = load_nodes
        self._max_nodes = max_nodes

    def _description(self, name: str) -> dict | None:
        if self.store.last(name) >= 0:
            spark = self.store.spark
            folder = self.store.latest_folder(name)
            if files.exists(spark, path := f"{folder}/{DESCRIPTION_FILE}"):
                return {"folder": folder} | json.loads(files.read_text(spark, path))
        return None

    def _given(self, *names: str) -> list[Forest]:
        if (nodes_df := self._nodes()) is not None:
            return load_forests(nodes_df, *names, max_nodes=self._max_nodes)
        if names:
            raise LookupError(f"no stored model is named {names[0]!r}")
        return []

    def _parameters(self, metadata: dict) -> DataFrame:
        return self.store.spark.read.parquet(
            f"{metadata['folder']}/{metadata['parameters']}"
        )

    def _trained(self, name: str, metadata: dict) -> Model:
        rows = self._parameters(metadata).take(self._max_nodes + 1)
        fill_values = metadata["fills"]
        if len(rows) > self._max_nodes:
            raise ValueError(f"{name} has more than {self._max_nodes} nodes")
        if metadata["family"] == "logistic_regression":
            weights = dict(
                zip(
                    fill_values,
                    rows[0].coefficientMatrix.toArray()[0].tolist(),
                    strict=True,
                )
            )
            return LinearModel(
                name, float(rows[0].interceptVector[0]), weights, fill_values
            )
        tree_weights = metadata["tree_weights"]
        nodes = [_parse_mllib_node(row, fill_values, tree_weights) for row in rows]
        return (BoostedTrees if tree_weights else Forest)(name, nodes)

    def is_saved(self, name: str) -> bool:
        """Return whether the store has a model or alias with this name."""
        return self._description(name) is not None

    def version(self, name: str) -> int:
        """Return the version, which increases on each reassignment; -1 for a pretrained forest."""
        return self.store.last(name)

    def stands_for(self, name: str) -> str:
        """Resolve an alias to the original model name. Other names are returned unchanged."""
        return (self._description(name) or {}).get("stands_for", name)

    def load(self, name: str) -> Model:
        """Load a model by name. Raises ``LookupError`` if it does not exist."""
        metadata = self._description(name) or {}
        if "family" in metadata:
            return self._trained(name, metadata)
        (forest,) = self._given(metadata.get("stands_for", name))
        forest.name = name
        return forest

    def load_all(self) -> list[Model]:
        """Load every model and alias, sorted by name."""
        table_names = files.list_names(self.store.spark, self.store.root)
        models = {forest.name: forest for forest in self._given()}
        models |= {name: self.load(name) for name in filter(self.is_saved, table_names)}
        return [models[name] for name in sorted(models)]

    def point(self, alias: str, name: str) -> None:
        """Point ``alias`` at the model currently registered as ``name``.

        A trained model's parameters are copied, so retraining ``name`` does not affect the alias.
        """
        metadata = {"stands_for": name} | (self._description(name) or {})
        with self.store.new_version(alias) as folder:
            if "family" in metadata:
                self._parameters(metadata).write.parquet(
                    f"{folder}/{metadata['parameters']}"
                )
            metadata.pop("folder", None)
            files.write_text(
                self.store.spark, f"{folder}/{DESCRIPTION_FILE}", json.dumps(metadata)
            )
