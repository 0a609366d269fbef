"""Train a classifier from the votes of noisy labelling functions (Ratner et al., 2016)."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonloom.llm.fitting import fit_logistic, sigmoid

# Prior on each labeller's reliability, and the strength of that prior as a pseudo-count of votes.
_ASSUMED_RELIABILITY, _ASSUMED_VOTES = 0.85, 20
_RELIABILITY_RANGE = (0.5, 0.99)


@dataclass(frozen=True)
class LabelModel:
    """The estimated accuracy of each labeller and the classifier's feature weights."""

    reliabilities: tuple[float, ...]
    weights: Mapping[str, float]

    def probability(self, votes: Column, traits: Column) -> Column:
        """Return the positive-class probability. Features unseen in training have zero weight."""
        entries = map(F.lit, chain.from_iterable(self.weights.items()))
        weights = F.create_map(*entries).cast("map<string, double>")
        log_odds = F.aggregate(
            _build_features(votes, traits),
            F.lit(0.0),
            lambda acc, name: acc + F.coalesce(weights[name], F.lit(0.0)),
        )
        return 1 / (1 + F.exp(-log_odds))


def train_label_model(
    examples: DataFrame, n_labellers: int, prior: float
) -> LabelModel:
    """Estimate the labellers' reliabilities, then train a classifier on the resulting soft labels.

    Each example has ``votes`` (1, -1, or 0 to abstain, per labeller) and ``traits`` (feature names
    from a fixed set). ``prior`` is the positive-class probability of an example with no votes.
    Spark counts the examples by pattern, and both fits use only those counts, so the size of the
    collected data doesn't depend on the size of the input.
    """
    pattern_counts = examples.groupBy("votes", "traits").count()
    features = _build_features(F.col("votes"), F.col("traits")).alias("features")
    patterns = sorted(pattern_counts.select(features, "votes", "count").collect())
    votes = np.array([p["votes"] for p in patterns], float).reshape(
        len(patterns), n_labellers
    )
    counts = np.array([p["count"] for p in patterns], float)
    reliabilities, posteriors = estimate_reliabilities(votes, counts, prior)

    names = sorted({name for p in patterns for name in p["features"]})
    indicators = np.array(
        [[name in p["features"] for name in names] for p in patterns], float
    )
    weights = fit_logistic(
        indicators.reshape(len(patterns), len(names)), posteriors, counts, 0.01
    )
    return LabelModel(tuple(reliabilities.tolist()), dict(zip(names, weights.tolist())))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: float, n_steps: int = 200
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeller reliabilities and vote pattern posteriors by expectation-maximisation."""
    reliabilities = np.full(votes.shape[1], _ASSUMED_RELIABILITY)
    n_votes = counts @ np.abs(votes) + _ASSUMED_VOTES
    for _ in range(n_steps):
        posteriors = sigmoid(_logit(prior) + votes @ _logit(reliabilities))
        n_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        n_correct += _ASSUMED_RELIABILITY * _ASSUMED_VOTES
        reliabilities = np.clip(n_correct / n_votes, *_RELIABILITY_RANGE)
    return reliabilities, posteriors


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _build_features(votes: Column, traits: Column) -> Column:
    vote_features = F.transform(
        votes, lambda vote, i: F.when(vote != 0, F.format_string("%d:%+d", i, vote))
    )
    return F.concat(traits, F.array_compact(vote_features))
