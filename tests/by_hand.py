"""Single-machine reference implementations of computations that can't be expressed in SQL."""

import numpy as np
import pandas as pd

from dissensus.defaults import PREDICTORS


def squared_distances(points, centroids):
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def cluster_means(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def run_lloyd(points, centroids):
    """Run Lloyd's algorithm to convergence and return each point's cluster index."""
    centroids, labels = centroids.copy(), None
    while True:
        previous_labels = labels
        labels = squared_distances(points, centroids).round(10).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            return labels
        centroids[np.unique(labels)] = cluster_means(points, labels)


def median_inertia(points, k, runs=15):
    """Return the median inertia over independent k-means++ runs."""
    rng, inertias = np.random.default_rng(k), []
    for _ in range(runs):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            costs = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=costs / costs.sum())]]
            )
        inertias.append(inertia(points, run_lloyd(points, centroids)))
    return np.median(inertias)


def silhouette(points, labels):
    scores = []
    for point, label in zip(points, labels):
        distances = np.linalg.norm(points - point, axis=1)
        n_other_members = (labels == label).sum() - 1
        intra_dist = distances[labels == label].sum() / max(n_other_members, 1)
        inter_dist = min(
            distances[labels == other].mean()
            for other in np.unique(labels)
            if other != label
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if n_other_members and max(intra_dist, inter_dist)
            else 0.0
        )
    return float(np.mean(scores))


def class_probabilities(features, parameters):
    exp_logits = np.exp(
        np.column_stack([features, np.ones(len(features))]) @ parameters.T
    )
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def logistic_regression(features, labels, sample_weight=1):
    """Fit with Newton's method. Return one row per class in sorted order: its weights, then its intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    weighted_design = design * np.reshape(sample_weight, (-1, 1))
    targets = labels[:, None] == np.unique(labels)
    parameters = np.zeros((targets.shape[1], design.shape[1]))
    penalty_mask = np.ones_like(parameters)
    penalty_mask[:, -1] = 0
    for _ in range(60):
        probs = class_probabilities(features, parameters)
        gradient = (probs - targets).T @ weighted_design + penalty_mask * parameters
        softmax_jacobian = probs[:, :, None] * (
            np.eye(len(parameters)) - probs[:, None, :]
        )
        hessian = np.einsum(
            "nab,ni,nj->aibj", softmax_jacobian, weighted_design, design, optimize=True
        ).reshape(parameters.size, -1)
        step = np.linalg.lstsq(
            hessian + np.diag(penalty_mask.ravel()), gradient.ravel(), rcond=1e-12
        )[0]
        parameters -= step.reshape(parameters.shape) / max(1, np.abs(step).max())
    return parameters


def metrics(actual, predicted) -> list[float]:
    """Return accuracy, then macro-averaged precision, recall and F1, then their support-weighted averages."""
    scores, supports = [], []
    for label in np.union1d(actual, predicted):
        tp = sum(predicted[actual == label] == label)
        n_predicted = sum(predicted == label)
        support = sum(actual == label)
        scores.append(
            (
                tp / max(n_predicted, 1),
                tp / max(support, 1),
                2 * tp / (n_predicted + support),
            )
        )
        supports.append(support)
    averages = (*np.mean(scores, axis=0), *np.average(scores, axis=0, weights=supports))
    return list(map(float, ((actual == predicted).mean(), *averages)))


def lookup_accuracy(train: pd.DataFrame, test: pd.DataFrame) -> float:
    """Return the accuracy of predicting the most frequent training cluster for each combination of predictors."""
    modal_clusters = (
        train.groupby(list(PREDICTORS))["cluster"]
        .agg(lambda labels: labels.mode().min())
        .rename("guess")
    )
    predicted = test.join(modal_clusters, on=list(PREDICTORS))["guess"].fillna(
        train["cluster"].mode().min()
    )
    return (predicted == test["cluster"]).mean()


def allocate_train_quotas(sizes: dict[int, int]) -> dict[int, int]:
    """Allocate 90% of all examples across clusters using the largest remainder method."""
    total = sum(sizes.values())
    train_size = 9 * total // 10
    quotas = {cluster: size * train_size // total for cluster, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda cluster: (-(sizes[cluster] * train_size % total), cluster)
    )
    for cluster in by_remainder[: train_size - sum(quotas.values())]:
        quotas[cluster] += 1
    return quotas
