"""Decision trees stored as flat arrays and evaluated one Arrow batch at a time."""

from collections.abc import Iterator, Mapping
from functools import reduce
from operator import iadd
from typing import NamedTuple, Self

import numpy as np

from lendgauge.models.inputs import picked

# Contributions below this magnitude are floating-point error and are set to 0.
_EPSILON = 1e-14
_TREE_BATCH_SIZE = 4
# Traversal steps to run before dropping records that have reached a leaf from the active set.
_STEP_BATCH_SIZE = 4


class TreeEnsemble(NamedTuple):
    """An additive tree ensemble. All fields except `roots` have one entry per node.

    A leaf is its own left and right child. Values below `threshold` go left, as does NaN if `missing_left` is set.
    Inputs are a matrix with one row per model input and one column per record.
    """

    roots: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    cover: np.ndarray
    value: np.ndarray

    @property
    def is_leaf(self) -> np.ndarray:
        """Boolean mask of the leaf nodes."""
        return self.left == self.right

    def levels(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the nodes at each depth, with the fraction of its tree's training rows that reached each node."""
        is_split = ~self.is_leaf
        levels = [(self.roots, np.ones(len(self.roots)))]
        while (split_mask := is_split[levels[-1][0]]).any():
            parents, fractions = (np.tile(array[split_mask], 2) for array in levels[-1])
            children = np.concatenate(
                [side[levels[-1][0][split_mask]] for side in (self.left, self.right)]
            )
            levels.append(
                (children, fractions * self.cover[children] / self.cover[parents])
            )
        return levels

    @property
    def depth(self) -> int:
        """The maximum number of splits on any root-to-leaf path."""
        return len(self.levels()) - 1

    @property
    def expected_value(self) -> float:
        """The cover-weighted mean prediction, i.e. the SHAP base value."""
        leaf_values = self.value * self.is_leaf
        return float(
            sum(leaf_values[nodes] @ fractions for nodes, fractions in self.levels())
        )

    def _goes_left(self, node: int, inputs: np.ndarray) -> np.ndarray:
        values = inputs[self.feature[node]]
        threshold = self.threshold[node]
        return ~(values >= threshold) if self.missing_left[node] else values < threshold

    def first(self, num_trees: int) -> Self:
        """Return an ensemble of the first `num_trees` trees."""
        return self._replace(roots=self.roots[:num_trees])

    def _value_below(
        self, node: int, inputs: np.ndarray | Mapping[int, np.ndarray]
    ) -> np.ndarray | float:
        """Evaluate the subtree rooted at `node`.

        This is a method because a recursive closure's reference cycle would retain the batch until the next GC run.
        """
        if self.left[node] == self.right[node]:
            return self.value[node]
        left = self._value_below(self.left[node], inputs)
        right = self._value_below(self.right[node], inputs)
        return np.where(self._goes_left(node, inputs), left, right)

    def tree_values(
        self, inputs: np.ndarray | Mapping[int, np.ndarray]
    ) -> Iterator[np.ndarray | float]:
        """Yield each tree's leaf value for every record. The input arrays only need to be broadcastable."""
        return (self._value_below(root, inputs) for root in self.roots)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Sum each record's leaf values across all trees."""
        return sum(self.tree_values(inputs), np.zeros(inputs.shape[1]))

    def leaves(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a (tree, record) matrix of leaf indices per batch of trees. Cost scales with depth, not node count."""
        num_records = inputs.shape[1]
        is_split = ~self.is_leaf
        has_missing = np.isnan(inputs).any()
        flat_inputs = inputs.ravel()
        feature_offsets = self.feature.astype(np.intp) * num_records
        children = np.stack([self.right, self.left], 1, dtype=np.intp).ravel()
        for start in range(0, len(self.roots), _TREE_BATCH_SIZE):
            roots = self.roots[start : start + _TREE_BATCH_SIZE]
            nodes = roots.repeat(num_records)
            records = np.tile(np.arange(num_records), len(roots))
            leaf_indices = np.empty(len(nodes), np.intp)
            positions = np.arange(len(nodes))
            while len(nodes):
                for _ in range(_STEP_BATCH_SIZE):
                    values = picked(
                        flat_inputs, picked(feature_offsets, nodes) + records
                    )
                    goes_left = values < picked(self.threshold, nodes)
                    if has_missing:
                        goes_left = np.where(
                            np.isnan(values), self.missing_left.take(nodes), goes_left
                        ).astype(bool)
                    nodes = picked(children, nodes + nodes + goes_left)
                leaf_indices[positions] = nodes
                active = np.flatnonzero(is_split.take(nodes))
                nodes = nodes.take(active)
                records = records.take(active)
                positions = positions.take(active)
            yield leaf_indices.reshape(len(roots), num_records)

    def shapley_values(self, inputs: np.ndarray) -> np.ndarray:
        """Compute exact Shapley values per input and record, marginalising unknown inputs by node cover.

        If each input is known with probability t, the prediction is a polynomial in t, and an input's Shapley value
        is the integral over t of its partial derivative (Owen, 1972). Gauss-Legendre quadrature integrates such
        a polynomial exactly, so each tree needs only one traversal at a few values of t.
        """
        roots = self.roots[~self.is_leaf[self.roots]]
        shap_values = np.zeros(inputs.shape)
        point_counts = [
            (self._most_inputs(root, frozenset()) + 1) // 2 for root in roots
        ]
        traversals = {
            num_points: _TreeShapTraversal(
                self, inputs, *_quadrature(num_points), shap_values
            )
            for num_points in set(point_counts)
        }
        for root, num_points in zip(roots, point_counts, strict=True):
            traversals[num_points].visit(
                root, np.ones((num_points, inputs.shape[1])), {}
            )
        return np.where(np.abs(shap_values) < _EPSILON, 0.0, shap_values)

    def _most_inputs(self, node: int, path_features: frozenset) -> int:
        """Return the maximum number of distinct inputs on any path through `node`, i.e. its polynomial degree."""
        if self.left[node] == self.right[node]:
            return len(path_features)
        path_features = path_features | {self.feature[node]}
        return max(
            self._most_inputs(self.left[node], path_features),
            self._most_inputs(self.right[node], path_features),
        )


def _quadrature(num_points: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Legendre quadrature points and weights on [0, 1]."""
    points, weights = np.polynomial.legendre.leggauss(num_points)
    return (points + 1) / 2, weights / 2


class _TreeShapTraversal(NamedTuple):
    """TreeSHAP traversal state for one batch. It has no reference cycles, so the batch is freed right after use.

    A record takes a branch with probability `cover_ratio + known_prob * delta`: the branch's fraction of the cover,
    shifted towards 0 or 1 by the probability that the input is known. `delta` is zero for records routed off the
    path by an earlier split on the same input.
    """

    trees: TreeEnsemble
    inputs: np.ndarray
    t: np.ndarray
    weights: np.ndarray
    values: np.ndarray

    def visit(
        self, node: int, reach_prob: np.ndarray, path_state: dict[int, tuple]
    ) -> np.ndarray:
        """Accumulate a subtree's contributions into `values` and return its expected value per t and record.

        `path_state` maps each input on the path to its cumulative cover ratio and a mask of records passing its splits.
        """
        trees, inputs, t, weights, shap_values = self
        feature = trees.feature[node]
        path_ratio, path_mask = path_state.get(feature, (1.0, None))
        pass_prob = path_ratio + (1 - path_ratio) * t
        known_prob = (t / pass_prob)[:, None]
        derivative_weights = weights * path_ratio / pass_prob**2
        goes_left = trees._goes_left(node, inputs)

        expectation_terms = []
        leaf_baselines = []
        leaf_deltas = []
        for child, branch_mask in (
            (trees.left[node], goes_left),
            (trees.right[node], ~goes_left),
        ):
            cover_ratio = trees.cover[child] / trees.cover[node]
            delta = branch_mask - cover_ratio
            if path_mask is not None:
                delta *= path_mask
                branch_mask = branch_mask & path_mask
            if trees.left[child] == trees.right[child]:
                leaf_baselines.append(trees.value[child] * cover_ratio)
                leaf_deltas.append(trees.value[child] * delta)
                continue
            branch_prob = known_prob * delta
            branch_prob += cover_ratio
            child_reach_prob = reach_prob * branch_prob
            expected = self.visit(
                child,
                child_reach_prob,
                path_state | {feature: (path_ratio * cover_ratio, branch_mask)},
            )
            shap_values[feature] += delta * (
                derivative_weights
                @ np.multiply(reach_prob, expected, out=child_reach_prob)
            )
            expectation_terms.append(np.multiply(branch_prob, expected, out=expected))
        if leaf_deltas:
            delta = reduce(iadd, leaf_deltas)
            shap_values[feature] += delta * (derivative_weights @ reach_prob)
            expectation_terms += known_prob * delta, sum(leaf_baselines)
        return reduce(iadd, expectation_terms)
