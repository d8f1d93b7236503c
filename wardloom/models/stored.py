"""Save and load a classifier together with its preprocessing recipe so that they stay in sync."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardloom.models.base import Classifier, ConstantClassifier
from wardloom.models.kernel_svm import KernelClassifier
from wardloom.models.linear import LinearClassifier
from wardloom.models.mllib import Forest, MllibClassifier
from wardloom.models.naive_bayes import GaussianClassifier
from wardloom.models.neighbours import NeighbourClassifier
from wardloom.models.tree import Tree
from wardloom.operators.recipes import Recipe
from wardloom.sources import files

_MANIFEST = "model.json"
_CLASSIFIERS = {
    classifier_type.__name__: classifier_type
    for classifier_type in (
        ConstantClassifier,
        Forest,
        GaussianClassifier,
        KernelClassifier,
        LinearClassifier,
        MllibClassifier,
        NeighbourClassifier,
        Tree,
    )
}


@dataclass(frozen=True)
class Model:
    """The preprocessing recipe and classifier needed to score raw records."""

    recipe: Recipe
    classifier: Classifier

    def score(self, df: DataFrame) -> DataFrame:
        """Add `inputs` and the classifier's output columns. Outputs are null for rows with a missing feature."""
        return self.classifier.predict(self.recipe.apply(df))

    def save(self, spark: SparkSession, parent_uri: str) -> str:
        """Write the model to a new folder under `parent_uri` and return its URI.

        The manifest is written last, so a partially saved model cannot be loaded.
        """
        uri = f"{parent_uri}/{uuid.uuid4().hex[:12]}"
        state = self.classifier.store(uri)
        recipe = self.recipe.with_codes_under(spark, f"{uri}/codes")
        manifest = {
            "recipe": recipe.to_dicts(),
            "kind": type(self.classifier).__name__,
            "state": state,
        }
        files.write_json(spark, f"{uri}/{_MANIFEST}", manifest)
        return uri

    @classmethod
    def load(cls, spark: SparkSession, uri: str) -> "Model":
        """Load the model that `save` wrote to `uri`."""
        manifest = files.read_json(spark, f"{uri}/{_MANIFEST}")
        classifier = _CLASSIFIERS[manifest["kind"]].restore(
            spark, uri, manifest["state"]
        )
        return cls(Recipe.from_dicts(manifest["recipe"]), classifier)
