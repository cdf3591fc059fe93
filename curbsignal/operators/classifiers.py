"""Text classifiers whose vocabulary and model are both fitted on training documents only."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsignal.execution import cached
from curbsignal.functions.expressions import SEED, nested_literal, deterministic_rand
from curbsignal.operators.feature_blocks import sparse_features
from curbsignal.operators.linear_models import (
    LinearModel,
    Loss,
    Shape,
    fit_linear_model,
    logistic_loss,
    squared_hinge_loss,
)
from curbsignal.operators.splits import bounded_sample
from curbsignal.operators.vectorizer import Vectorizer
from curbsignal.scratch import checkpointed

MAX_FOREST_ROWS = 100_000

_FOREST_ROWS_PER_TASK = 1_500


@dataclass(frozen=True)
class TrainingSet:
    """Vectorised training documents (``line_no``, ``vector``, ``label``) that several models can share."""

    vectorizer: Vectorizer
    class_sizes: Mapping[str, int]
    examples: DataFrame

    @classmethod
    def from_documents(
        cls, documents: DataFrame, label_col: str, vocabulary_size: int
    ) -> TrainingSet:
        """Fit a vocabulary and vectorise rows with ``line_no``, ``terms`` and a non-null ``label_col``.

        Any number of classes is supported; a model has one coefficient per class and term.
        """
        class_sizes = dict(sorted(documents.groupBy(label_col).count().collect()))
        vectorizer = Vectorizer.fit(documents, vocabulary_size)
        label_index = (
            F.array_position(
                nested_literal(list(class_sizes), "array<string>"), F.col(label_col)
            )
            - 1
        )
        examples = vectorizer.transform(documents).withColumn(
            "label", label_index.cast("int")
        )
        return cls(
            vectorizer, class_sizes, examples.select("line_no", "vector", "label")
        )

    @property
    def shape(self) -> Shape:
        """The row, class and feature counts."""
        return Shape(
            sum(self.class_sizes.values()),
            len(self.class_sizes),
            len(self.vectorizer.terms),
        )


@dataclass(frozen=True)
class TextClassifier:
    """Predicts one of ``labels`` from a document's ``terms``."""

    vectorizer: Vectorizer
    labels: tuple[str, ...]
    model: LinearModel | RandomForestClassificationModel

    def predict(self, documents: DataFrame, prediction_col: str) -> DataFrame:
        """Add the predicted label, which is null only if the training set was empty. Supports streaming input."""
        vectors = self.vectorizer.transform(documents)
        if isinstance(self.model, LinearModel):
            predictions = vectors.withColumn(
                "_class", self.model.predict(sparse_features("vector"))
            )
        else:
            predictions = self.model.transform(vectors)
        label = F.get(
            nested_literal(list(self.labels), "array<string>"),
            F.col("_class").cast("int"),
        )
        return predictions.withColumn(prediction_col, label).drop("vector", "_class")


def train_logistic(
    training: TrainingSet,
    balanced: bool = False,
    c: float = 1.0,
    max_iterations: int = 1_000,
) -> TextClassifier:
    """Train a multinomial logistic regression. If ``balanced``, every class has the same total weight."""
    return _train_linear(training, logistic_loss, c, max_iterations, balanced)


def train_svm(
    training: TrainingSet, c: float = 1.0, max_iterations: int = 1_000
) -> TextClassifier:
    """Train a one-vs-rest linear SVM with squared hinge loss, which predicts the highest-scoring class."""
    return _train_linear(training, squared_hinge_loss, c, max_iterations)


def train_forest(
    training: TrainingSet,
    trees: int = 50,
    max_depth: int = 20,
    seed: int = SEED,
    max_training_rows: int = MAX_FOREST_ROWS,
) -> TextClassifier:
    """Train a random forest that considers the square root of the feature count at each split.

    Trees grow with the training set and must fit in memory, so training uses at most
    ``max_training_rows`` rows, sampled by a hash of ``line_no``. The same rows and seed produce the same
    forest on any cluster.
    """
    num_rows, num_classes, _ = training.shape
    if num_classes < 2:
        return _constant_classifier(training)
    forest = RandomForestClassifier(
        featuresCol="vector",
        predictionCol="_class",
        probabilityCol="",
        rawPredictionCol="",
        numTrees=trees,
        maxDepth=max_depth,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=seed,
    )
    sample_key = deterministic_rand(F.lit("forest"), "line_no", seed=seed)
    examples = bounded_sample(
        training.examples, sample_key, max_training_rows, num_rows
    )
    # Bootstrap samples depend on partitioning and row order, so derive both from the data alone.
    num_partitions = max(1, min(num_rows, max_training_rows) // _FOREST_ROWS_PER_TASK)
    partitioned_df = examples.repartition(
        num_partitions, "line_no"
    ).sortWithinPartitions("line_no")
    with checkpointed(partitioned_df) as checkpointed_df, cached(
        checkpointed_df
    ) as cached_df:
        return TextClassifier(
            training.vectorizer, tuple(training.class_sizes), forest.fit(cached_df)
        )


def _train_linear(
    training: TrainingSet,
    loss: Loss,
    c: float,
    max_iterations: int,
    balanced: bool = False,
) -> TextClassifier:
    num_rows, num_classes, _ = training.shape
    if num_classes < 2:
        return _constant_classifier(training)
    class_weights = [
        num_rows / (num_classes * size) if balanced else 1.0
        for size in training.class_sizes.values()
    ]
    examples = training.examples.select(
        sparse_features("vector").alias("features"),
        "label",
        nested_literal(class_weights, "array<double>")[F.col("label")].alias("weight"),
    )
    model = fit_linear_model(examples, training.shape, loss, c, max_iterations)
    return TextClassifier(training.vectorizer, tuple(training.class_sizes), model)


def _constant_classifier(training: TrainingSet) -> TextClassifier:
    """Return a constant classifier for a training set with fewer than two classes."""
    model = LinearModel(np.zeros((1, len(training.vectorizer.terms) + 1)))
    return TextClassifier(training.vectorizer, tuple(training.class_sizes), model)
