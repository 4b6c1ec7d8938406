"""Local reference implementations of splitting, encoding and fitting, to verify Spark results."""

import hashlib
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd


def with_split(
    df: pd.DataFrame, key: str, seed: int, sizes: Mapping[str, int]
) -> pd.DataFrame:
    """Sort rows by a seeded hash of the key and assign consecutive splits of the given sizes."""
    digests = [hashlib.md5(f"{seed}:{value}".encode()).hexdigest() for value in df[key]]
    sorted_df = df.iloc[np.argsort(digests)]
    return sorted_df.assign(split=np.repeat(list(sizes), list(sizes.values())))


def encode_features(
    df: pd.DataFrame, columns: Sequence[str], fit_mask: pd.Series
) -> pd.DataFrame:
    """Build a design matrix with an intercept, numeric features and one-hot encoded categories.

    Only categories seen in the `fit_mask` rows are encoded.
    """
    names = sorted(pd.get_dummies(df.loc[fit_mask, list(columns)], prefix_sep="="))
    matrix = pd.get_dummies(df[list(columns)], prefix_sep="=")[names].astype(float)
    return matrix.where(np.isfinite(matrix), 0).assign(intercept=1.0)[
        ["intercept", *names]
    ]


def sigmoid(logits):
    return (1 + np.tanh(logits / 2)) / 2


def fit_ridge(
    x: pd.DataFrame, y: pd.Series, penalty: float, free_intercept: bool
) -> pd.Series:
    """Fit ridge regression as ordinary least squares with one extra row per penalised weight."""
    penalty_rows = np.sqrt(penalty) * np.eye(x.shape[1])[int(free_intercept) :]
    solution = np.linalg.lstsq(
        np.vstack([x, penalty_rows]), np.append(y, np.zeros(len(penalty_rows)))
    )[0]
    return pd.Series(solution, x.columns)


def logistic(
    x: pd.DataFrame, y: pd.Series, c: float, free_intercept: bool
) -> pd.Series:
    """Fit L2-regularised logistic regression by damped iteratively reweighted least squares."""
    weights = pd.Series(0.0, x.columns)
    for _ in range(60):
        logits = x.to_numpy() @ weights.to_numpy()
        sqrt_variance = np.sqrt(sigmoid(logits) * sigmoid(-logits)).clip(1e-4)
        working_response = (
            sqrt_variance * logits + (y.to_numpy() - sigmoid(logits)) / sqrt_variance
        )
        weights += 0.5 * (
            fit_ridge(
                x.mul(sqrt_variance, axis=0), working_response, 1 / c, free_intercept
            )
            - weights
        )
    return weights


def predict_exact_tree(
    x: pd.DataFrame, y: pd.Series, depth: int, min_leaf: int
) -> pd.Series:
    """Fit a tree on the rows in `y` by exhaustive split search and predict every row of `x`."""
    candidate_masks = (
        x[name] <= threshold
        for name in (x if depth else [])
        for threshold in np.convolve(np.unique(x[name][y.index]), [0.5, 0.5])[1:-1]
    )

    def compute_gain(left_mask: pd.Series) -> float:
        train_left_mask = left_mask[y.index].to_numpy()
        n_left = train_left_mask.sum()
        n_right = len(y) - train_left_mask.sum()
        return (
            (y[train_left_mask] - y.mean()).sum() ** 2 / (n_left * n_right)
            if min(n_left, n_right) >= min_leaf
            else 0
        )

    left_mask = max(candidate_masks, key=compute_gain, default=None)
    if left_mask is None or compute_gain(left_mask) == 0:
        return pd.Series(y.mean(), x.index)
    predictions = (
        predict_exact_tree(x[mask], y[mask[y.index]], depth - 1, min_leaf)
        for mask in (left_mask, ~left_mask)
    )
    return pd.concat(predictions).sort_index()


def compute_newton_steps(
    x: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> np.ndarray:
    """Return each row's Newton step from a tree grown by exhaustive split search.

    A split must leave a Hessian sum of at least 1 in each child.
    """

    def compute_gain(left_mask: np.ndarray) -> float:
        return sum(
            gradients[mask].sum() ** 2 / hessians[mask].sum()
            for mask in (left_mask, ~left_mask)
        )

    candidate_masks = (
        column <= value for column in x.T for value in np.unique(column) if depth
    )
    valid_masks = (
        left_mask
        for left_mask in candidate_masks
        if min(hessians[left_mask].sum(), hessians[~left_mask].sum()) >= 1
    )
    steps = np.full(len(x), -gradients.sum() / hessians.sum())
    if (left_mask := max(valid_masks, key=compute_gain, default=None)) is not None:
        for mask in (left_mask, ~left_mask):
            steps[mask] = compute_newton_steps(
                x[mask], gradients[mask], hessians[mask], depth - 1
            )
    return steps


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))
