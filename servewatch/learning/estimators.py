"""Estimators that each implement one iteration of an algorithm run by ``fitting.fit``."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KMeans1D:
    """One-dimensional Lloyd's algorithm. Points are (value, weight); the model is [centres..., weights...]."""

    max_iterations: int
    edge_decimals: int = 6

    def summarize(self, model: np.ndarray, points: np.ndarray) -> np.ndarray:
        centres, _ = model.reshape(2, -1)
        values, weights = points.T
        # Round the edges so that summation order cannot change the bin of a value that lies on a midpoint.
        edges = ((centres[:-1] + centres[1:]) / 2).round(self.edge_decimals)
        bins = edges.searchsorted(values, side="right")
        return np.concatenate(
            [
                np.bincount(bins, terms, len(centres))
                for terms in (values * weights, weights)
            ]
        )

    def update(self, model: np.ndarray, summary: np.ndarray) -> tuple[np.ndarray, bool]:
        centres, _ = model.reshape(2, -1)
        sums, weights = summary.reshape(2, -1)
        new_centres = np.divide(sums, weights, out=centres.copy(), where=weights > 0)
        return np.concatenate([new_centres, weights]), (new_centres == centres).all()


@dataclass(frozen=True)
class PriorShift:
    """Expectation-maximisation for class prior shift (Saerens, Latinne and Decaestecker, 2002).

    Points are (score, weight); the model is [current positive rate, training positive rate].
    """

    max_iterations: int
    tolerance: float

    def summarize(self, model: np.ndarray, points: np.ndarray) -> np.ndarray:
        rate, training_rate = model
        scores, weights = points.T
        positive = scores * rate / training_rate
        negative = (1 - scores) * (1 - rate) / (1 - training_rate)
        return np.array([weights @ (positive / (positive + negative)), weights.sum()])

    def update(self, model: np.ndarray, summary: np.ndarray) -> tuple[np.ndarray, bool]:
        rate, training_rate = model
        next_rate = summary[0] / summary[1]
        return (
            np.array([next_rate, training_rate]),
            abs(next_rate - rate) < self.tolerance,
        )


@dataclass(frozen=True)
class Logistic:
    """Logistic regression with L2 regularisation towards a prior, fitted by Newton's method with step halving.

    Points are (positives, negatives, inputs...). The model holds the best objective so far and its unpenalised
    loss, followed by three coefficient vectors: best, candidate and prior.
    """

    penalty: float
    tolerance: float = 1e-10
    max_iterations: int = 200

    def summarize(self, model: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Compute the loss, gradient and Hessian at the candidate coefficients."""
        _, candidate, _ = model[2:].reshape(3, -1)
        positives = points[:, 0]
        negatives = points[:, 1]
        inputs = points[:, 2:]
        logits = inputs @ candidate
        loss_if_positive = np.logaddexp(0, -logits)
        loss_if_negative = np.logaddexp(0, logits)
        p_positive = np.exp(-loss_if_positive)
        p_negative = np.exp(-loss_if_negative)
        loss = positives @ loss_if_positive + negatives @ loss_if_negative
        gradient = inputs.T @ (negatives * p_positive - positives * p_negative)
        hessian = (
            inputs.T * ((positives + negatives) * p_positive * p_negative)
        ) @ inputs
        return np.concatenate([[loss], gradient, hessian.ravel()])

    def update(self, model: np.ndarray, summary: np.ndarray) -> tuple[np.ndarray, bool]:
        best, candidate, prior = model[2:].reshape(3, -1)
        size = len(candidate)
        prior_delta = candidate - prior
        loss = summary[0]
        gradient = summary[1 : 1 + size]
        hessian = summary[1 + size :].reshape(size, size)
        objective = loss + self.penalty * (prior_delta @ prior_delta) / 2
        objective_increased = objective > model[0] * (1 + 1e-12)
        if objective_increased:
            return (
                np.concatenate([model[:2], best, (best + candidate) / 2, prior]),
                False,
            )
        step = np.linalg.solve(
            hessian + self.penalty * np.eye(size), gradient + self.penalty * prior_delta
        )
        return (
            np.concatenate([[objective, loss], candidate, candidate - step, prior]),
            np.abs(step).max() < self.tolerance,
        )


@dataclass(frozen=True)
class SplittingKMeans:
    """K-means that splits clusters starting from a single centre, so it needs no random initialisation.

    Until the target cluster count is reached, clusters are split along the axis that reduces their cost most.
    Lloyd's iterations follow. The cost never increases. The model is [point dimension, centres...].
    """

    clusters: int
    max_iterations: int = 12
    tolerance: float = 0.01

    def summarize(self, model: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Count and sum each cluster's points and, while splitting, those above its centre on each axis."""
        centres = model[1:].reshape(-1, int(model[0]))
        assignments = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        augmented_points = np.column_stack([np.ones(len(points)), points])
        stats = []
        for index, centre in enumerate(centres):
            members = augmented_points[assignments == index]
            stats.append(members.sum(axis=0))
            if len(centres) < self.clusters:
                stats.append(((members[:, 1:] > centre).T @ members).ravel())
        return np.concatenate(stats)

    def update(self, model: np.ndarray, summary: np.ndarray) -> tuple[np.ndarray, bool]:
        width = int(model[0])
        cluster_sums = summary.reshape((len(model) - 1) // width, -1, width + 1)
        splits = [self._best_split(sums) for sums in cluster_sums if sums[0, 0] > 0]
        splits.sort(key=lambda split: split[0], reverse=True)
        max_splits = self.clusters - len(splits)
        new_sums = np.vstack(
            [
                children if rank < max_splits else children.sum(axis=0)
                for rank, (_, children) in enumerate(splits)
            ]
        )
        updated = np.concatenate([[width], (new_sums[:, 1:] / new_sums[:, :1]).ravel()])
        return (
            updated,
            len(updated) == len(model)
            and np.abs(updated - model).max() < self.tolerance,
        )

    @staticmethod
    def _best_split(sums: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the best split's cost reduction and child sums, or 0 and the parent sums if no split exists."""
        parent, above = sums[0], sums[1:]
        above = above[(above[:, 0] > 0) & (above[:, 0] < parent[0])]
        if not len(above):
            return 0.0, parent[None]
        below = parent - above
        mean_diffs = above[:, 1:] / above[:, :1] - below[:, 1:] / below[:, :1]
        gains = (mean_diffs**2).sum(axis=1) * above[:, 0] * below[:, 0] / parent[0]
        best = gains.argmax()
        return gains[best], np.array([below[best], above[best]])
