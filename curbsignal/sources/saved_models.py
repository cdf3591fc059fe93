"""Save and load linear text classifiers as a table of term weights and a list of classes."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa

from curbsignal.filesystem import Location
from curbsignal.operators.classifiers import TextClassifier
from curbsignal.operators.linear_models import LinearModel
from curbsignal.operators.vectorizer import Vectorizer
from curbsignal.sources.files import write_parquet


def save_classifier(classifier: TextClassifier, folder: Location) -> None:
    """Save a classifier, writing the success marker last so that partial writes can be detected."""
    if not isinstance(classifier.model, LinearModel):
        raise TypeError(
            "Only linear classifiers are saved here; a forest has MLlib's own writer."
        )
    *weights, intercepts = classifier.model.coefficients.T
    vectorizer = classifier.vectorizer
    terms_table = pa.table(
        {"term": vectorizer.terms, "idf": vectorizer.idf, "weights": weights}
    )
    write_parquet(
        folder.spark.createDataFrame(terms_table).coalesce(1), (folder / "terms").path
    )
    class_metadata = {"labels": classifier.labels, "intercepts": intercepts.tolist()}
    (folder / "classes.json").write_text(json.dumps(class_metadata))
    (folder / "_SAVED").write_text("")


def has_saved_classifier(folder: Location) -> bool:
    """Return whether ``folder`` contains a fully written classifier."""
    return (folder / "_SAVED").exists()


def load_classifier(folder: Location) -> TextClassifier:
    """Load the classifier in ``folder`` onto the driver. Its size is bounded by the vocabulary limit."""
    class_metadata = json.loads((folder / "classes.json").read_text())
    terms_table = (
        folder.spark.read.parquet((folder / "terms").path).toArrow().sort_by("term")
    )
    return TextClassifier(
        Vectorizer(
            tuple(terms_table["term"].to_pylist()),
            tuple(terms_table["idf"].to_pylist()),
        ),
        tuple(class_metadata["labels"]),
        LinearModel(
            np.column_stack(
                [*terms_table["weights"].to_numpy(), class_metadata["intercepts"]]
            )
        ),
    )
