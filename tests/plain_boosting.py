"""Reference gradient-boosted trees using exhaustive split search over individual readings."""

import numpy as np


def fit_predict_tree(features, target, depth, categorical=None):
    """Fit a regression tree by variance reduction and return its training set predictions."""
    predictions = np.full(len(target), target.mean())
    best_loss = ((target - predictions) ** 2).sum()
    best_left_mask = None
    for feature_index in range(features.shape[1] if depth else 0):
        column = features[:, feature_index]
        if feature_index == categorical:
            means = {
                value: target[column == value].mean() for value in np.unique(column)
            }
            column = np.array([means[value] for value in column])
        for threshold in np.unique(column)[:-1]:
            left_mask = column <= threshold
            loss = sum(
                target[mask].var() * mask.sum() for mask in (left_mask, ~left_mask)
            )
            if loss < best_loss:
                best_loss, best_left_mask = loss, left_mask
    for mask in () if best_left_mask is None else (best_left_mask, ~best_left_mask):
        predictions[mask] = fit_predict_tree(
            features[mask], target[mask], depth - 1, categorical
        )
    return predictions


def compute_staged_rmse(
    features, target, trees=20, depth=5, start=None, categorical=None
):
    """Return the training RMSE after each tree, optionally warm-starting from ``start`` scores."""
    scores, staged_rmse = start, []
    for _ in range(trees):
        if scores is None:
            scores = fit_predict_tree(features, target, depth, categorical)
        else:
            scores = scores + 0.1 * fit_predict_tree(
                features, 2 * (target - scores), depth, categorical
            )
        staged_rmse.append(rmse(target - scores))
    return staged_rmse


def rmse(residuals):
    return float(np.sqrt(np.mean(np.square(residuals))))
