"""Column name normalisation and validation."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def normalize_column_name(name: str) -> str:
    """Trim and lowercase a column name, and replace spaces with underscores."""
    return name.strip().lower().replace(" ", "_")


def standardize_columns(df: DataFrame) -> DataFrame:
    """Normalise all column names, raising ``ValueError`` if any of them collide."""
    names = [normalize_column_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"Column names collide once standardised: {', '.join(duplicates)}"
        )
    return df if names == df.columns else df.toDF(*names)


def require_columns(
    columns: Sequence[str], required: Iterable[str], dataset_name: str
) -> None:
    """Raise a ``ValueError`` listing every required column missing from ``columns``."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise ValueError(f"{dataset_name} lacks required columns: {', '.join(missing)}")
