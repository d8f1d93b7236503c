"""Classifier trainers, keyed by the short names used in the model registry."""

import logging

from wardloom.models.base import Classifier, ConstantClassifier, Trainer, TrainingSet
from wardloom.models.kernel_svm import train_kernel_svm
from wardloom.models.linear import train_linear_hinge, train_logistic
from wardloom.models.mllib import train_boosting, train_forest
from wardloom.models.naive_bayes import train_naive_bayes
from wardloom.models.neighbours import train_neighbours
from wardloom.models.network import train_network
from wardloom.models.tree import train_tree

log = logging.getLogger(__name__)

TRAINERS: dict[str, Trainer] = {
    "lrc": train_logistic,
    "rfc": train_forest,
    "dtc": train_tree,
    "svc": train_kernel_svm,
    "gbc": train_boosting,
    "gnb": train_naive_bayes,
    "ann": train_network,
    "knn": train_neighbours,
    "sgd": train_linear_hinge,
}


def train(trainer: Trainer | str, data: TrainingSet) -> Classifier:
    """Fit a classifier using a trainer function or its name in `TRAINERS`.

    Falls back to predicting the majority class if there are fewer than two classes or no features.
    """
    if isinstance(trainer, str):
        trainer = TRAINERS[trainer]
    if len(data.classes) < 2 or data.n_inputs == 0:
        log.warning(
            "Nothing to learn from %d classes and %d inputs",
            len(data.classes),
            data.n_inputs,
        )
        return ConstantClassifier(
            max(data.classes, key=data.class_sizes.get, default=0)
        )
    return trainer(data)
