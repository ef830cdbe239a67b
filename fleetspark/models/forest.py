"""Tree ensembles loaded by name from a node table and scored on the executors."""

from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, get, posexplode

from fleetspark.functions.basics import nested_literal, evaluate_once
from fleetspark.models.base import Model

# Limits model size. A model does not grow with the data, but it is serialized to every task.
MAX_NODES = 1_000_000


class Node(NamedTuple):
    """A tree node. A row goes left if its feature (or the fill value, if null) is <= threshold."""

    node_id: int
    root_id: int
    is_leaf: bool
    feature: str
    threshold: float
    fill_value: float
    left_id: int
    right_id: int
    failure_share: float


class Forest(Model):
    """An ensemble of binary trees with a failure rate per leaf. Inputs are bound by column name.

    Trees are traversed with NumPy over Arrow batches, one level at a time for all rows. The
    equivalent SQL expression generates a method too large for the JVM to compile and is far slower.
    """

    def __init__(self, name: str, nodes: Sequence[Node]):
        self._nodes = nodes = sorted(nodes)
        super().__init__(name)
        index_by_id = {node.node_id: index for index, node in enumerate(nodes)}
        self._roots = sorted({index_by_id[node.root_id] for node in nodes})
        self._shares = np.array([node.failure_share for node in nodes])
        self._children = np.array(
            [(index_by_id[node.left_id], index_by_id[node.right_id]) for node in nodes]
        )

    def splits(self) -> Counter[str]:
        """Count the internal nodes that split on each feature."""
        return Counter(node.feature for node in self._nodes if not node.is_leaf)

    def cut(self, name: str, depth: int) -> "Forest":
        """Return the forest pruned to ``depth``, as MLlib would train it with that max depth.

        As in MLlib, sibling leaves that predict the same class are merged into their parent.
        """

        def prune(index: int, remaining_depth: int) -> list[Node]:
            node = self._nodes[index]
            if remaining_depth and not node.is_leaf:
                left, right = (
                    prune(child, remaining_depth - 1) for child in self._children[index]
                )
                classes_differ = (left[0].failure_share > 0.5) != (
                    right[0].failure_share > 0.5
                )
                if classes_differ or len(left) + len(right) > 2:
                    return [node, *left, *right]
            return [
                node._replace(is_leaf=True, left_id=node.node_id, right_id=node.node_id)
            ]

        return Forest(
            name, [node for root in self._roots for node in prune(root, depth)]
        )

    def _inner_levels(self) -> list[list[int]]:
        """Return the internal node indices of all trees, grouped by depth."""
        levels, frontier = [], self._roots
        while internal_nodes := [
            index for index in frontier if not self._nodes[index].is_leaf
        ]:
            levels.append(internal_nodes)
            frontier = self._children[internal_nodes].ravel().tolist()
        return levels

    def _mean_over_trees(self, leaf_values: np.ndarray) -> Callable[..., pa.Array]:
        """Build a function that maps features to the mean leaf value (or vector) over all trees.

        The closure captures only array data, so executors do not need this package installed.
        """
        index_by_feature = {name: index for index, name in enumerate(self.features)}
        feature_indices = np.array(
            [index_by_feature.get(node.feature, 0) for node in self._nodes]
        )
        thresholds = np.array([node.threshold for node in self._nodes])
        fill_goes_right = (
            np.array([node.fill_value for node in self._nodes]) > thresholds
        )
        # Each input is stored twice, with nulls as -inf and as +inf. A node reads the copy that
        # routes nulls to the same child as its fill value. Leaves point to themselves.
        offsets = 2 * feature_indices + fill_goes_right
        children = self._children.ravel()
        roots = self._roots
        depth = len(self._inner_levels())

        def predict_batch(*inputs: pa.Array) -> pa.Array:
            values = (column.to_numpy(zero_copy_only=False) for column in inputs)
            matrix = np.column_stack(
                [
                    np.where(np.isnan(x), sentinel, x)
                    for x in values
                    for sentinel in (-np.inf, np.inf)
                ]
            )
            cells = matrix.ravel()
            row_starts = np.arange(0, matrix.size, matrix.shape[1])
            total = 0.0
            for root in roots:
                nodes = np.full(len(matrix), root)
                for _ in range(depth):
                    nodes = children[
                        2 * nodes
                        + (cells[row_starts + offsets[nodes]] > thresholds[nodes])
                    ]
                total = total + leaf_values[nodes]
            mean = total / len(roots)
            if mean.ndim == 1:
                return pa.array(mean)
            return pa.ListArray.from_arrays(
                range(0, mean.size + 1, mean.shape[1]), mean.ravel()
            )

        return predict_batch

    def _function(self) -> Callable[..., pa.Array]:
        return self._mean_over_trees(self._shares)

    def explain(self, df: DataFrame) -> DataFrame:
        """Explode each row into its split features, with ``feature_value`` and ``contribution``.

        Each split on a decision path attributes its change in failure rate to its feature. A path's
        contributions and split counts depend only on its leaf, so they are precomputed.
        """
        num_features = len(self._inputs())
        contributions, split_counts = np.zeros((2, len(self._nodes), num_features))
        for level in self._inner_levels():
            for parent in level:
                feature_index = self.features.index(self._nodes[parent].feature)
                for child in self._children[parent]:
                    contributions[child], split_counts[child] = (
                        contributions[parent],
                        split_counts[parent],
                    )
                    contributions[child, feature_index] += (
                        self._shares[child] - self._shares[parent]
                    )
                    split_counts[child, feature_index] += 1
        explain_batch = self._mean_over_trees(np.hstack([contributions, split_counts]))
        path_stats = arrow_udf(explain_batch, "array<double>")(*self._inputs())
        feature_index = col("slot")
        features = posexplode(nested_literal(self.features, "array<string>")).alias(
            "slot", "feature"
        )
        return (
            df.select("*", evaluate_once(path_stats).alias("paths"))
            .select("*", features)
            .where(get("paths", feature_index + num_features) > 0)
            .select(
                *df.columns,
                "feature",
                get(array(*self._inputs()), feature_index).alias("feature_value"),
                get("paths", feature_index).alias("contribution"),
            )
        )


class BoostedTrees(Forest):
    """Boosted trees whose mean output is half the failure log-odds. Contributions use that scale."""

    def _function(self) -> Callable[..., pa.Array]:
        predict_margin = super()._function()
        return lambda *inputs: pa.array(
            (1 + np.tanh(predict_margin(*inputs).to_numpy())) / 2
        )


def load_forests(
    nodes_df: DataFrame, *names: str, max_nodes: int = MAX_NODES
) -> list[Forest]:
    """Load the named models from a node table in the given order, or all if none are named."""
    selected_df = nodes_df.where(col("model_name").isin(*names)) if names else nodes_df
    rows = selected_df.select("model_name", *Node._fields).take(max_nodes + 1)
    if len(rows) > max_nodes:
        raise ValueError(
            f"the models have more than {max_nodes} nodes; load fewer at a time"
        )
    nodes_by_model: dict[str, list[Node]] = {}
    for name, *node_fields in rows:
        nodes_by_model.setdefault(name, []).append(Node(*node_fields))
    if missing_names := [name for name in names if name not in nodes_by_model]:
        raise LookupError(
            f"no stored model is named {', '.join(map(repr, missing_names))}"
        )
    return [
        Forest(name, nodes_by_model[name]) for name in names or sorted(nodes_by_model)
    ]
