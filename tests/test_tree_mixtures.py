from __future__ import annotations

import numpy as np

from wearline.models.base import ArrayModel
from wearline.models.tree_growth import Node
from wearline.models.trees import TreeEnsemble, FlatTrees
from wearline.models.window_set import WindowShape


def test_swapping_one_feature_traverses_only_affected_paths(monkeypatch):
    rng = np.random.default_rng(0)
    shape = WindowShape()

    def make_tree(n_splits: int) -> list[Node]:
        split_nodes = [
            Node(0.0, rng.integers(shape.n_cells), rng.normal(), 2 * n + 1)
            for n in range(n_splits)
        ]
        return split_nodes + list(map(Node, rng.normal(size=n_splits + 1)))

    trees = FlatTrees.from_nodes([make_tree(15), make_tree(0), make_tree(40)])
    model = TreeEnsemble(shape, trees, rng.random(3), np.zeros(13), np.full(13, 0.5))
    (values, replacements), keep_mask = rng.normal(size=(2, 200, 25, 13)), ~np.eye(
        13, dtype=bool
    )
    expected = ArrayModel.predict_mixed(model, values, replacements, keep_mask)
    traversal_counts = []
    original_descend = FlatTrees.descend
    np.testing.assert_allclose(
        model.predict_mixed(values, values, keep_mask)[:, 5],
        model.predict(values),
        atol=1e-12,
    )
    monkeypatch.setattr(
        FlatTrees,
        "descend",
        lambda *args: traversal_counts.append(args[1].size) or original_descend(*args),
    )
    np.testing.assert_allclose(
        model.predict_mixed(values, replacements, keep_mask), expected, atol=1e-12
    )
    assert sum(traversal_counts) < 0.2 * 3 * expected.size


def test_perturbation_recomputes_only_subtree_below_flipped_split(monkeypatch):
    # With so few features, a decision path often splits on the same one more than once.
    rng = np.random.default_rng(1)
    shape = WindowShape(2, ("a", "b"))
    split_nodes = [
        Node(0.0, rng.integers(shape.n_cells), rng.normal(), 2 * n + 1)
        for n in range(100)
    ]
    trees = FlatTrees.from_nodes(
        [split_nodes + list(map(Node, rng.normal(size=101))), [Node(1.0)]]
    )
    model = TreeEnsemble(shape, trees, np.ones(2), np.zeros(2), np.ones(2))
    values = rng.normal(size=(600, 2, 2))
    expected = ArrayModel.differences(model, values, 0.8)
    start_nodes = []
    original_descend = FlatTrees.descend
    monkeypatch.setattr(
        FlatTrees,
        "descend",
        lambda *args: start_nodes.extend(args[1]) or original_descend(*args),
    )
    np.testing.assert_allclose(model.differences(values, 0.8), expected, atol=1e-12)
    assert start_nodes and not np.isin(start_nodes, trees.roots).any()
