"""Build TF-IDF feature vectors using the vocabulary and weighting from :mod:`.tfidf`."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from curbsignal.operators.tfidf import fit_vocabulary


@dataclass(frozen=True)
class Vectorizer:
    """Fitted TF-IDF model holding the vocabulary ``terms`` in code-point order and their ``idf`` values."""

    terms: tuple[str, ...]
    idf: tuple[float, ...]

    @classmethod
    def fit(cls, documents: DataFrame, vocab_size: int) -> Vectorizer:
        """Fit on the ``terms`` column. Only the top ``vocab_size`` terms are collected to the driver."""
        vocabulary = sorted(
            fit_vocabulary(documents, vocab_size).select("term", "idf").collect()
        )
        # MLlib does not support zero-length vectors, so pad an empty vocabulary with a term that never occurs.
        return cls(*zip(*(vocabulary or [("", 1.0)])))

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add a sparse, L2-normalised ``vector`` (all zeros if no terms match). Supports streaming."""
        return self._stages.transform(documents).drop("_counts", "_products")

    @cached_property
    def _stages(self) -> PipelineModel:
        idf = Vectors.dense(self.idf)
        return PipelineModel(
            [
                CountVectorizerModel.from_vocabulary(
                    list(self.terms), "terms", "_counts"
                ),
                ElementwiseProduct(
                    scalingVec=idf, inputCol="_counts", outputCol="_products"
                ),
                Normalizer(inputCol="_products", outputCol="vector"),
            ]
        )
