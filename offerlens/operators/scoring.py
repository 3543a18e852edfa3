"""Score each offer with its category's isolation forest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from offerlens.functions.isolation import Forest, ForestNodes
from offerlens.operators.batches import coalesce_batches
from offerlens.operators.features import FEATURES
from offerlens.operators.relational import broadcast_if_small

# Forests are broadcast up to this total node count: 25 MB, or about ninety categories.
MAX_BROADCAST_NODES = 1_000_000
# Scoring batch size, chosen so that each forest is reused while it is in the CPU cache.
ROWS_PER_SLICE = 250_000

# Feature columns that are not needed after scoring.
_INPUT_ONLY_COLUMNS = ["price", "price_spread", "num_stores"]


class _TaskModelCache:
    """Per-task cache of model rows. Each forest is built lazily on first use."""

    def __init__(self, models: pa.Table) -> None:
        self._models = models
        self._rows = {
            category: row for row, category in enumerate(models["category"].to_pylist())
        }
        self._forests: dict[int, Forest] = {}

    def score(self, offers: pa.Table) -> pa.Table:
        """Add ``raw_score`` to a table of offers, which may span multiple categories."""
        inputs = [offers[name] for name in FEATURES[:-1]] + [
            offers["num_stores"].fill_null(1)
        ]
        values = np.column_stack([column.to_numpy() for column in inputs])
        categories = offers["category"].combine_chunks().dictionary_encode()
        codes = categories.indices.to_numpy()
        scores = np.full(len(offers), np.nan)
        for code, category in enumerate(categories.dictionary.to_pylist()):
            if category in self._rows:
                indices = np.flatnonzero(codes == code)
                scores[indices] = self._apply(self._rows[category], values[indices])
        raw_scores = pa.array(scores, mask=np.isnan(scores))
        return offers.drop_columns(_INPUT_ONLY_COLUMNS).append_column(
            "raw_score", raw_scores
        )

    def _apply(self, row: int, values: np.ndarray) -> np.ndarray:
        def get_array(name: str) -> np.ndarray:
            return self._models[name][row].values.to_numpy()

        if row not in self._forests:
            self._forests[row] = Forest(
                ForestNodes(*map(get_array, ForestNodes._fields)), len(FEATURES)
            )
        features = values / (1, 1, 1, self._models["store_divisor"][row].as_py())
        return self._forests[row].score(
            (features - get_array("means")) / get_array("scales")
        )


class Scorer:
    """Scores offer features with a fixed set of models. Create it once and reuse it across batches.

    If the forests are small enough, they are broadcast and offers are scored without a shuffle.
    Otherwise, offers are cogrouped with their forest, and large categories are salted into slices.
    """

    def __init__(
        self,
        models: DataFrame,
        node_limit: int = MAX_BROADCAST_NODES,
        slice_rows: int = ROWS_PER_SLICE,
    ) -> None:
        self.models = models
        self._slice_rows = slice_rows
        self._shared = None
        if models.agg(F.zeroifnull(F.sum(F.size("tree")))).first()[0] <= node_limit:
            self._shared = models.sparkSession.sparkContext.broadcast(models.toArrow())

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``raw_score`` (null if there is no model) and drop all features but the discount."""
        output_fields = [
            field for field in features.schema if field.name not in _INPUT_ONLY_COLUMNS
        ]
        schema = StructType([*output_fields, StructField("raw_score", DoubleType())])
        if self._shared is None:
            return self._score_in_slices(features, schema)
        broadcast_models = self._shared
        slice_rows = self._slice_rows

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            models = _TaskModelCache(broadcast_models.value)
            for offers in coalesce_batches(batches, slice_rows):
                yield from models.score(offers).to_batches()

        return features.mapInArrow(score_partition, schema)

    def _score_in_slices(self, features: DataFrame, schema: StructType) -> DataFrame:
        def score_slice(offers: pa.Table, model: pa.Table) -> pa.Table:
            return _TaskModelCache(model).score(offers.drop_columns("slice"))

        num_slices = F.ceil(F.count("*") / self._slice_rows).alias("slices")
        slice_counts = broadcast_if_small(features.groupBy("category").agg(num_slices))
        offers = features.join(slice_counts, "category").select(
            *features.columns,
            F.pmod(F.xxhash64(*features.columns), "slices").alias("slice"),
        )
        slice_ids = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1))
        models = self.models.join(slice_counts, "category").withColumn(
            "slice", slice_ids
        )
        keys = ["category", "slice"]
        return (
            offers.groupBy(keys)
            .cogroup(models.groupBy(keys))
            .applyInArrow(score_slice, schema)
        )
