"""Brute-force reference implementations of the models, with inputs prepared in SQL."""

from typing import NamedTuple

import numpy as np

from tablewright.plans.employees_sql import CLEANED_OUTCOMES
from tablewright.plans.preparing_sql import APPLY_SAVED_PREPARATION, PREPARE_MODEL_READY
from tests.support import run_sql


class Examples(NamedTuple):
    ids: np.ndarray
    features: np.ndarray
    labels: np.ndarray


def load_attrition_examples(data_dir: str) -> Examples:
    label_sql = "employee_id IN (SELECT employee_id FROM employee_outcomes WHERE attrition = 'Yes')"
    numeric_columns = "age, gender, years_experience, monthly_salary, performance_score"
    return _load_examples(
        data_dir, PREPARE_MODEL_READY, numeric_columns, label_sql, scaled=[0, 2, 3, 4]
    )


def load_salary_examples(data_dir: str) -> Examples:
    numeric_columns = "age, gender, years_experience, performance_score, attrition"
    return _load_examples(
        data_dir,
        PREPARE_MODEL_READY,
        numeric_columns,
        "monthly_salary",
        scaled=[0, 2, 3],
    )


def get_salary_feature_names(data_dir: str) -> list[str]:
    cleaned = run_sql(
        data_dir, f"WITH {CLEANED_OUTCOMES} SELECT department, city FROM cleaned"
    )
    departments, cities = (
        sorted(set(column.to_pylist()))[1:] for column in cleaned.columns
    )
    numeric_columns = [
        "age",
        "gender",
        "years_experience",
        "performance_score",
        "attrition",
    ]
    return (
        numeric_columns
        + [f"Dept_{name}" for name in departments]
        + [f"City_{name}" for name in cities]
    )


def load_current_examples(data_dir: str) -> Examples:
    numeric_columns = "age, gender, years_experience, monthly_salary, performance_score"
    return _load_examples(
        data_dir, APPLY_SAVED_PREPARATION, numeric_columns, "0", scaled=[]
    )


def fit_logistic_weights(
    features: np.ndarray, labels: np.ndarray, loss_weight=1.0
) -> np.ndarray:
    """Fit logistic regression by Newton's method; return the coefficients, then the intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1 / loss_weight] * features.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probabilities = predict_logistic_scores(weights, features)
        hessian = (
            design.T @ (design * (probabilities * (1 - probabilities))[:, None])
            + penalty
        )
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + penalty @ weights
        )
    return weights


def predict_logistic_scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-features @ weights[:-1] - weights[-1]))


def compute_current_scores(data_dir: str) -> dict[int, float]:
    """Fit a logistic model on labelled employees; return current employees' attrition probabilities."""
    train = load_attrition_examples(data_dir)
    current = load_current_examples(data_dir)
    weights = fit_logistic_weights(train.features, train.labels)
    return dict(zip(current.ids, predict_logistic_scores(weights, current.features)))


def fit_least_squares(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    means = features.mean(axis=0)
    coefficients = np.linalg.lstsq(
        features - means, labels - labels.mean(), rcond=1e-11
    )[0]
    return coefficients, labels.mean() - means @ coefficients


def find_nearest_neighbours(
    train: Examples, query: np.ndarray, k: int = 7
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and Euclidean distances of the ``k`` nearest examples."""
    squared_distances = ((train.features - query) ** 2).sum(axis=1)
    indices = np.lexsort((train.ids, squared_distances.round(10)))[:k]
    return indices, np.sqrt(squared_distances[indices])


def fit_predict_tree(
    features, labels, queries, depth, select_features=range, gains=None
) -> np.ndarray:
    """Fit a tree by exhaustive split search on the selected features and predict leaf means."""
    feature_indices = select_features(features.shape[1]) if depth else []
    splits = [
        _find_best_split(features, labels, feature_index)
        for feature_index in feature_indices
    ]
    gain, feature_index, threshold = max(splits, default=(0, 0, 0))
    predictions = np.full(len(queries), labels.mean())
    if gain > 1e-12:
        if gains is not None:
            gains[feature_index] += gain
        for compare in np.less_equal, np.greater:
            train_mask = compare(features[:, feature_index], threshold)
            query_mask = compare(queries[:, feature_index], threshold)
            predictions[query_mask] = fit_predict_tree(
                features[train_mask],
                labels[train_mask],
                queries[query_mask],
                depth - 1,
                select_features,
                gains,
            )
    return predictions


def fit_predict_forest(
    train: Examples, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scores and feature importances of 200 bootstrapped trees of maximum depth 6."""
    rng = np.random.default_rng(0)
    scores = []
    importances = []

    def sample_features(n_features):
        return rng.permutation(n_features)[: int(n_features**0.5)]

    for _ in range(200):
        sample_indices = rng.integers(0, len(train.ids), len(train.ids))
        gains = np.zeros(train.features.shape[1])
        features = train.features[sample_indices]
        labels = train.labels[sample_indices]
        scores.append(
            fit_predict_tree(features, labels, queries, 6, sample_features, gains)
        )
        importances.append(gains / gains.sum())
    return np.mean(scores, axis=0), np.mean(importances, axis=0)


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, feature_index: int
) -> tuple[float, int, float]:
    thresholds, bin_indices, counts = np.unique(
        features[:, feature_index], return_inverse=True, return_counts=True
    )
    if len(thresholds) < 2:
        return 0, feature_index, 0
    left_counts = counts.cumsum()[:-1]
    left_residual_sums = np.bincount(bin_indices, labels - labels.mean()).cumsum()[:-1]
    gains = left_residual_sums**2 * (1 / left_counts + 1 / (len(labels) - left_counts))
    return gains.max(), feature_index, thresholds[gains.argmax()]


def _load_examples(
    data_dir: str, source_sql: str, numeric_columns: str, label_sql: str, scaled: list
) -> Examples:
    table = run_sql(
        data_dir,
        f"""
        SELECT employee_id, list_concat([{numeric_columns}], dept_flags, city_flags), ({label_sql})::DOUBLE
        FROM ({source_sql}) ORDER BY employee_id
        """,
    )
    ids, features, labels = (np.array(column.to_pylist()) for column in table.columns)
    for feature_index in scaled:
        column = features[:, feature_index]
        features[:, feature_index] = (column - column.min()) / np.ptp(column)
    return Examples(ids, features, labels)
