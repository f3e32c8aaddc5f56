"""Reference graph algorithms that relax edges until convergence or solve the linear system directly."""

from collections import Counter

import numpy as np


def least_connected(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def page_rank(nodes, weighted_edges):
    index = {node: i for i, node in enumerate(nodes)}
    out_weights = Counter()
    for source, _, weight in weighted_edges:
        out_weights[source] += weight
    transition_matrix = np.zeros((len(index), len(index)))
    transition_matrix[:, [index[node] for node in nodes if not out_weights[node]]] = (
        1 / len(index)
    )
    for source, target, weight in weighted_edges:
        transition_matrix[index[target], index[source]] += weight / out_weights[source]
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(index)) - 0.85 * transition_matrix, np.full(len(index), 0.15)
            ).tolist(),
        )
    )


def find_nearest_targets(target_nodes, edges):
    nearest = {node: (0, node) for node in target_nodes}
    while True:
        previous = dict(nearest)
        for source, target in edges:
            if target in nearest:
                candidate = nearest[target][0] + 1, nearest[target][1]
                nearest[source] = min(candidate, nearest.get(source, candidate))
        if nearest == previous:
            return nearest
