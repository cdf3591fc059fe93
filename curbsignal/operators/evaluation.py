"""Classification metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsignal.operators.joins import join_with_lookup
from curbsignal.scratch import materialize

_COUNT_COLUMNS = ("support", "predicted", "correct")
_SCORE_COLUMNS = ("precision", "recall", "f1")


def class_scores(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, precision, recall and F1 for each class that appears as a label or prediction.

    A score with a zero denominator is 0. With ``by``, each group (such as a model) is scored separately.
    """
    confusion = df.groupBy(*by, label_col, prediction_col).count()
    unpivoted = confusion.select(
        *by,
        "count",
        (F.col(label_col) == F.col(prediction_col)).alias("_agree"),
        F.posexplode(F.array(label_col, prediction_col)).alias("_side", "_class"),
    )
    is_label = F.col("_side") == 0
    conditions = (is_label, ~is_label, is_label & F.col("_agree"))
    counts = unpivoted.groupBy(*by, F.col("_class").alias(label_col)).agg(
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in zip(_COUNT_COLUMNS, conditions)
        )
    )
    support, predicted, correct = map(F.col, _COUNT_COLUMNS)
    return counts.withColumns(
        {
            "precision": _safe_divide(correct, predicted),
            "recall": _safe_divide(correct, support),
            "f1": _safe_divide(2 * correct, support + predicted),
        }
    )


def classification_report(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the :func:`class_scores` rows (``kind`` is ``class``), their averages and the overall ``accuracy``.

    The ``macro avg`` and ``weighted avg`` rows have a null label and the summed counts. Empty input
    produces an empty report.
    """
    per_class = materialize(
        class_scores(df, label_col, prediction_col, by), "class-scores"
    )
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    macro_avgs = [F.avg(name).alias(name) for name in _SCORE_COLUMNS]
    weighted_avgs = [
        _safe_divide(F.sum(F.col(name) * F.col("support")), F.sum("support")).alias(
            name
        )
        for name in _SCORE_COLUMNS
    ]
    totals = per_class.groupBy(*by).agg(
        F.array(
            F.struct(F.lit("macro avg").alias("kind"), *sums, *macro_avgs),
            F.struct(F.lit("weighted avg").alias("kind"), *sums, *weighted_avgs),
        ).alias("_averages"),
        _safe_divide(F.sum("correct"), F.sum("support")).alias("accuracy"),
    )
    averages = totals.select(*by, F.inline("_averages"), "accuracy").dropna(
        subset="support"
    )
    accuracy = totals.select(*by, "accuracy")
    if by:
        per_class = join_with_lookup(per_class, accuracy, by, nulls_match=True)
    else:
        per_class = per_class.withColumn("accuracy", accuracy.scalar())
    report = per_class.withColumn("kind", F.lit("class")).unionByName(
        averages, allowMissingColumns=True
    )
    return report.select(
        *by, "kind", label_col, *_COUNT_COLUMNS, *_SCORE_COLUMNS, "accuracy"
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
