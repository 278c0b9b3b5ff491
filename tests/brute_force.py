"""Brute-force reference implementations of the distributed algorithms, for small inputs only."""

import math
from collections import Counter

import numpy as np
import regex

from tidemill.functions.text import STOP_WORDS


def logistic(x, y, c=1.0):
    """Fit logistic regression to convergence by accelerated gradient descent; return a class probability function."""
    classes, mean = np.unique(y), x.mean(axis=0)
    design = np.column_stack([x - mean, np.ones(len(x))])
    one_hot = (y[:, None] == classes).astype(float)
    trainable_mask = (
        np.array([0.0, 1.0]) if len(classes) == 2 else np.ones(len(classes))
    )
    penalty_mask = np.append(np.ones(x.shape[1]), 0)[:, None]

    def predict_proba(rows, weights):
        scores = np.exp(rows @ weights - (rows @ weights).max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    learning_rate = 1 / (1 + c * np.linalg.norm(design, 2) ** 2 / 2)
    weights = lookahead = np.zeros((design.shape[1], len(classes)))
    momentum_steps = 0
    while True:
        gradient = (
            c * design.T @ (predict_proba(design, lookahead) - one_hot)
            + penalty_mask * lookahead
        ) * trainable_mask
        if np.abs(gradient).max() < 1e-6:
            return lambda rows: predict_proba(
                np.column_stack([rows - mean, np.ones(len(rows))]), lookahead
            )
        new_weights = lookahead - learning_rate * gradient
        momentum_steps = (
            0 if (gradient * (new_weights - weights)).sum() > 0 else momentum_steps + 1
        )
        weights, lookahead = new_weights, new_weights + momentum_steps / (
            momentum_steps + 3
        ) * (new_weights - weights)


def words(text, min_length=1):
    return regex.findall(rf"[\p{{L}}\p{{N}}_]{{{min_length},}}", (text or "").lower())


def reference_tfidf(train, texts, min_documents=1):
    """Return the vocabulary of ``train`` and the L2-normalized TF-IDF weights of ``texts`` as a dense matrix."""
    doc_freq = Counter(
        term for text in train for term in set(words(text, 2)) - set(STOP_WORDS)
    )
    term_index = {
        term: i
        for i, term in enumerate(
            sorted(t for t, n in doc_freq.items() if n >= min_documents)
        )
    }
    weights = np.zeros((len(texts), len(term_index)))
    for row, text in enumerate(texts):
        for term in filter(term_index.__contains__, words(text, 2)):
            weights[row, term_index[term]] += (
                math.log((1 + len(train)) / (1 + doc_freq[term])) + 1
            )
    return list(term_index), weights / np.maximum(
        np.linalg.norm(weights, axis=1, keepdims=True), 1e-300
    )


def pairwise_distances(xy):
    dx = xy[:, None, 0] - xy[:, 0]
    dy = xy[:, None, 1] - xy[:, 1]
    return np.sqrt(dx * dx + dy * dy)


def single_linkage(xy, n_clusters):
    """Label each point with the lowest index in its single-linkage cluster. Points must be sorted by id."""
    labels, (low, high) = np.arange(len(xy)), np.triu_indices(len(xy), 1)
    remaining = len(xy)
    for pair in np.lexsort((high, low, pairwise_distances(xy)[low, high])):
        if remaining <= n_clusters:
            break
        first, second = sorted((labels[low[pair]], labels[high[pair]]))
        if first != second:
            labels[labels == second] = first
            remaining -= 1
    return labels


def complete_linkage(xy, n_clusters):
    """Label each point with the lowest index in its complete-linkage cluster. Points must be sorted by id."""
    labels = np.arange(len(xy))
    distances = pairwise_distances(xy)
    np.fill_diagonal(distances, np.inf)
    for _ in range(len(xy) - n_clusters):
        first, second = divmod(distances.argmin(), len(xy))
        distances[first] = distances[:, first] = np.maximum(
            distances[first], distances[second]
        )
        distances[second] = distances[:, second] = np.inf
        labels[labels == second] = first
    return labels


def density_clusters(xy, radius, min_points):
    """Return each point's DBSCAN role and its cluster's lowest core index (-1 for noise). Points must be sorted by id."""
    is_neighbor = pairwise_distances(xy) <= radius
    is_core = is_neighbor.sum(axis=1) >= min_points
    labels = np.full(len(xy), -1)
    for start in np.flatnonzero(is_core):
        stack = [start] if labels[start] < 0 else []
        while stack:
            new_members = np.flatnonzero(is_neighbor[stack.pop()] & (labels < 0))
            labels[new_members] = start
            stack += new_members[is_core[new_members]].tolist()
    return np.where(is_core, "core", np.where(labels < 0, "noise", "border")), labels


def nearest(xy, centroids):
    sq_distances = ((xy[:, None] - np.asarray(centroids)) ** 2).sum(axis=2)
    return sq_distances.argmin(axis=1), sq_distances.min(axis=1)


def lloyd(xy, centroids):
    """Run Lloyd's k-means and return the final centroids, cluster sizes and mean squared distance."""
    previous_cost = math.inf
    for _ in range(20):
        labels, sq_distances = nearest(xy, centroids)
        if not sq_distances.mean() < previous_cost:
            break
        previous_cost = sq_distances.mean()
        centroids = [
            xy[labels == i].mean(axis=0) if i in labels else centroid
            for i, centroid in enumerate(centroids)
        ]
    labels, sq_distances = nearest(xy, centroids)
    return (
        np.array(centroids),
        np.bincount(labels, minlength=len(centroids)),
        sq_distances.mean(),
    )
