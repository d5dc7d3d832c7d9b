"""NumPy kernels that run inside Spark tasks, on one Arrow batch or one ticker at a time."""

import sys

import numpy as np
from pyspark import cloudpickle

_NEWTON_TOLERANCE = 1e-8


def _find_leaf_indices(node, inputs, index_dtype):
    """Return the index of the leaf that each row reaches.

    A node is a leaf index or ``(input, threshold, left, right)``. Leaves are indexed from left to right,
    so vectorized small-integer arithmetic can select the branch, which is much faster than row-by-row traversal.
    """
    if not isinstance(node, tuple):
        return node
    name, threshold, left, right = node
    goes_left = inputs.get(name, 0.0) <= threshold
    if isinstance(goes_left, bool):
        return _find_leaf_indices(left if goes_left else right, inputs, index_dtype)
    left_idx = _find_leaf_indices(left, inputs, index_dtype)
    right_idx = _find_leaf_indices(right, inputs, index_dtype)
    return right_idx - goes_left.astype(index_dtype) * (right_idx - left_idx)


def forest_probabilities(trees, inputs, num_rows, replacements):
    """Return the mean leaf value per input row: the baseline at index 0, followed by one array per replaced input.

    A tree is ``(root, leaf values, input names)``. Only trees that use a replaced input are re-evaluated.
    """
    totals = np.zeros((1 + len(replacements), num_rows))
    for root, leaf_values, used_inputs in trees:
        index_dtype = np.min_scalar_type(len(leaf_values) - 1)
        baseline = leaf_values.take(_find_leaf_indices(root, inputs, index_dtype))
        totals[0] += baseline
        for i, (name, value) in enumerate(replacements.items(), start=1):
            if name in used_inputs:
                totals[i] += (
                    leaf_values.take(
                        _find_leaf_indices(root, {**inputs, name: value}, index_dtype)
                    )
                    - baseline
                )
    totals[1:] += totals[0]
    return totals / len(trees)


def fit_ridge_logistic(values, labels, penalty, max_zscore, max_iterations):
    """Fit a small L2-regularized logistic regression on standardized, clipped features using Newton's method."""
    means = values.mean(axis=0)
    scales = np.where(np.ptp(values, axis=0) > 0, values.std(axis=0), 1.0)
    design = np.column_stack(
        [
            ((values - means) / scales).clip(-max_zscore, max_zscore),
            np.ones(len(values)),
        ]
    )
    ridge = np.append(np.full(len(means), penalty), 0.0)
    weights, converged = np.zeros(len(ridge)), False
    for _ in range(max_iterations):
        probs = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, design.T @ (probs - labels) + ridge * weights)
        weights -= step
        if converged := bool(np.abs(step).max() < _NEWTON_TOLERANCE):
            break
    return {
        "means": means,
        "scales": scales,
        "weights": weights[:-1],
        "intercept": weights[-1],
        "converged": converged,
    }


# Pickle these functions by value, so executors need NumPy but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
