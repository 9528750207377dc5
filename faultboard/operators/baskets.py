"""Count item co-occurrences within baskets."""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items per side of one matrix product. Together with the Arrow batch size, this bounds task memory.
TILE_SIZE = 1024


def count_cooccurrences(
    basket_items_df: DataFrame,
    basket_keys: Sequence[str],
    item_col: str,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Count the baskets shared by each ordered pair of distinct, co-occurring items.

    ``basket_items_df`` has one row per basket and item. Baskets are never exploded into pairs: each
    task multiplies the incidence matrix of a batch of baskets by its transpose, and Spark sums the
    products. The result has the items in ``first`` and ``second`` and the count in ``together``.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def count_batch_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def build_incidence_matrix(
            row_indices: np.ndarray, codes: np.ndarray, start: int
        ) -> np.ndarray:
            in_tile = (codes >= start) & (codes < start + tile)
            matrix = np.zeros(
                (row_indices.max() + 1, min(tile, codes.max() + 1 - start)), np.float32
            )
            matrix[row_indices[in_tile], codes[in_tile] - start] = 1
            return matrix

        for batch in batches:
            encoded = batch["items"].flatten().dictionary_encode()
            item_names, codes = encoded.dictionary, encoded.indices.to_numpy()
            row_indices = batch["items"].value_parent_indices().to_numpy()
            for left_start, right_start in product(
                range(0, len(item_names), tile), repeat=2
            ):
                counts = build_incidence_matrix(
                    row_indices, codes, left_start
                ).T @ build_incidence_matrix(row_indices, codes, right_start)
                first_idx, second_idx = np.nonzero(counts)
                yield pa.record_batch(
                    {
                        "first": item_names.take(first_idx + left_start),
                        "second": item_names.take(second_idx + right_start),
                        "together": counts[first_idx, second_idx].astype(np.int64),
                    }
                )

    baskets_df = basket_items_df.groupBy(*basket_keys).agg(
        F.collect_list(item_col).alias("items")
    )
    return (
        baskets_df.filter(F.size("items") > 1)
        .select("items")
        .mapInArrow(count_batch_pairs, "first string, second string, together bigint")
        .filter(F.col("first") != F.col("second"))
        .groupBy("first", "second")
        .agg(F.sum("together").alias("together"))
    )
