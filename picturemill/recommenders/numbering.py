"""Integer encoding of image IDs for the recommenders' pairwise computations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from picturemill.operators.grouping import with_position
from picturemill.scratch import materialize


class ImageIndexer:
    """Maps favourited images to integer indices, assigned in ``image_id`` order to preserve tie-breaking."""

    def __init__(self, favorites: DataFrame):
        self._numbers = with_position(
            favorites.select("image_id").dropna().distinct(), ["image_id"]
        )

    def numbered(self, df: DataFrame) -> DataFrame:
        """Encode ``image_id`` as its index and materialize the result. Drops unindexed images but keeps null IDs."""
        joined = df.join(self._numbers.toDF("image_id", "_number"), "image_id", "left")
        joined = joined.filter("_number IS NOT NULL OR image_id IS NULL")
        return materialize(
            joined.withColumn("image_id", col("_number")).select(df.columns)
        )

    def named(self, df: DataFrame, column: str = "image_id") -> DataFrame:
        """Decode the indices in ``column`` back to the original image IDs."""
        joined = df.join(self._numbers.toDF("_name", column), column, "left")
        return joined.withColumn(column, col("_name")).select(df.columns)
