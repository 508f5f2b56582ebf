"""Map-side deduplication for streaming operators that do no partial aggregation before their shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spokeflow.operators.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def deduplicate_within_batches(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    both_ends: bool = False,
) -> DataFrame:
    """Keep the last row by `order_by` for each key within an Arrow batch, or the first and last if `both_ends`.

    There is no shuffle, so a key can still appear in every batch. At Spark's default batch size, a hot key is
    reduced to about one row in 10,000. Null keys compare equal, and nulls sort first.
    """
    sort_keys = [(name, "ascending") for name in (*keys, *order_by)]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sorted_indices = pc.sort_indices(
                batch, sort_keys, null_placement="at_start"
            )
            is_last = np.logical_or.reduce(
                [is_run_end(batch[key].take(sorted_indices)) for key in keys]
            )
            yield batch.take(
                sorted_indices.to_numpy()[
                    is_last | np.roll(is_last, 1) if both_ends else is_last
                ]
            )

    return df.mapInArrow(deduplicate_batches, df.schema)


def is_run_end(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a boolean mask marking the last element of each run of equal values."""
    current, following = values[:-1], values[1:]
    differs = pc.coalesce(
        pc.not_equal(current, following), pc.xor(current.is_null(), following.is_null())
    )
    return np.append(differs.to_numpy(zero_copy_only=False), True)
