"""Traverse saved decision trees for a batch of rows. Runs inside Spark tasks."""

from collections.abc import Sequence

import numpy as np

LEAF = -1
Tree = dict[str, np.ndarray]


def pack_tree(nodes: Sequence) -> Tree:
    """Convert a tree's node rows to arrays, replacing node numbers with array indices."""
    node_index = {node.node_no: i for i, node in enumerate(nodes)}
    counts = np.array([node.class_counts for node in nodes], dtype=float)
    children = [
        (
            (LEAF, LEAF)
            if node.feature == LEAF
            else (node_index[node.left_no], node_index[node.right_no])
        )
        for node in nodes
    ]
    return {
        "root": np.array(node_index[0]),
        "feature": np.array([node.feature for node in nodes]),
        "threshold": np.array([node.threshold for node in nodes]),
        "children": np.array(children),
        "shares": counts / counts.sum(axis=1, keepdims=True),
    }


def class_probabilities(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return class probabilities per row by averaging leaf class distributions across trees."""
    return sum(tree["shares"][_find_leaves(tree, features)] for tree in trees) / len(
        trees
    )


def _find_leaves(tree: Tree, features: np.ndarray) -> np.ndarray:
    current_nodes = np.full(len(features), tree["root"])
    active_rows = np.arange(len(features))
    for _ in tree["feature"]:
        active_rows = active_rows[tree["feature"][current_nodes[active_rows]] != LEAF]
        if len(active_rows) == 0:
            return current_nodes
        nodes = current_nodes[active_rows]
        goes_left = (
            features[active_rows, tree["feature"][nodes]] <= tree["threshold"][nodes]
        )
        current_nodes[active_rows] = tree["children"][nodes, np.where(goes_left, 0, 1)]
    raise ValueError("The nodes of a saved tree form a cycle.")
