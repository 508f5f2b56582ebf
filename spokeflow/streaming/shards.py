"""Sharded stateful processing for streams whose micro-batches contain most keys, such as during backlog catch-up.

`fold_by_key` makes several Python-JVM round trips per key in every batch. A larger fleet has both more bikes
and more batches, so that overhead grows quadratically with fleet size. Here state is keyed by *shard*: a hash
bucket of keys whose states and rows are serialized as Arrow tables. A batch makes a few round trips per affected
shard, and Python processes only the keys that appear in the batch or whose timers have expired.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeflow.operators.combining import is_run_end
from spokeflow.operators.workers import register_pickle_by_value
from spokeflow.streaming.keyed import Fold, FoldResult

register_pickle_by_value(__name__)

# A checkpoint can only be resumed with the shard count it was written with.
SHARDS = 1024

_PACK_CHUNK_ROWS = 250_000
_EXPIRY_COLUMN = "_due"


def pack_by_shard(df: DataFrame, key: str) -> DataFrame:
    """Serialize each partition's rows into a few Arrow blobs (`parcel`) per `shard` of `key`, without a shuffle."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            table = table.sort_by("shard")
            shards, starts, sizes = np.unique(
                table["shard"].to_numpy(), return_index=True, return_counts=True
            )
            values = table.drop_columns("shard")
            serialized = [
                _serialize_table(values.slice(start, size))
                for start, size in zip(starts, sizes)
            ]
            yield pa.record_batch({"shard": shards, "parcel": serialized})

    sharded = df.withColumn("shard", pmod(xxhash64(key), lit(SHARDS)).cast("int"))
    return sharded.mapInArrow(pack_batches, "shard int, parcel binary")


class ShardedFold(Fold):
    """Applies `fold` to each `key` within a shard produced by `pack_by_shard`. Keys must be non-null strings.

    For each key, all rows in a batch must sort after the rows of earlier batches by `order_column`.
    """

    state_schema = "states binary, due bigint"

    def __init__(self, fold: Fold, key: str, order_column: str):
        self.output_schema = f"{key} string, {fold.output_schema}"
        self.has_timers = fold.has_timers
        self._fold = fold
        self._key = key
        self._order = order_column
        self._schema = to_arrow_schema(
            StructType.fromDDL(
                f"{key} string, {_EXPIRY_COLUMN} bigint, {fold.state_schema}"
            )
        )

    def advance(self, shard: dict | None, packed_rows: Iterable[dict]) -> FoldResult:
        tables = [_deserialize_table(row["parcel"]) for row in packed_rows]
        if not tables:
            return shard, []
        rows = self._changes(pa.concat_tables(tables).combine_chunks())
        states = (
            _deserialize_table(shard["states"]) if shard else self._schema.empty_table()
        )
        old_states = self._by_key(
            states.filter(pc.is_in(states[self._key], rows[self._key]))
        )
        rows_by_key = groupby(rows.to_pylist(), itemgetter(self._key))
        results = {
            key: self._fold.advance(old_states.get(key), key_rows)
            for key, key_rows in rows_by_key
        }
        return self._after(shard, states, old_states, results)

    def due(self, shard: dict) -> int | None:
        return shard["due"]

    def expire(self, shard: dict) -> FoldResult:
        return self.expire_by(shard, np.iinfo(np.int64).max)

    def expire_by(self, shard: dict, watermark: int) -> FoldResult:
        states = _deserialize_table(shard["states"])
        expired = self._by_key(
            states.filter(pc.less_equal(states[_EXPIRY_COLUMN], watermark))
        )
        return self._after(
            shard,
            states,
            expired,
            {key: self._fold.expire(state) for key, state in expired.items()},
        )

    def _changes(self, rows: pa.Table) -> pa.Table:
        """Sort by key and order column, dropping rows with the same level as the key's previous row."""
        rows = rows.sort_by([(self._key, "ascending"), (self._order, "ascending")])
        if (levels := self._fold.levels(rows)) is None:
            return rows
        return rows.filter(np.roll(is_run_end(rows[self._key]) | is_run_end(levels), 1))

    def _by_key(self, states: pa.Table) -> dict[str, dict]:
        return dict(
            zip(
                states[self._key].to_pylist(),
                states.drop_columns([self._key, _EXPIRY_COLUMN]).to_pylist(),
            )
        )

    def _after(
        self,
        shard: dict | None,
        states: pa.Table,
        old_states: dict[str, dict],
        results: dict[str, FoldResult],
    ) -> FoldResult:
        """Merge per-key `results` that differ from `old_states` into the shard; return it with all output rows."""
        output_rows = [
            row | {self._key: key} for key, (_, rows) in results.items() for row in rows
        ]
        changed = {
            key: state
            for key, (state, _) in results.items()
            if state != old_states.get(key)
        }
        if not changed:
            return shard, output_rows
        unchanged = states.filter(
            pc.invert(pc.is_in(states[self._key], pa.array(changed.keys())))
        )
        upserts = [
            state | {self._key: key, _EXPIRY_COLUMN: self._fold.due(state)}
            for key, state in changed.items()
            if state
        ]
        states = pa.concat_tables(
            [unchanged, pa.Table.from_pylist(upserts, self._schema)]
        )
        return (
            {
                "states": _serialize_table(states),
                "due": pc.min(states[_EXPIRY_COLUMN]).as_py(),
            }
            if len(states)
            else None
        ), output_rows


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _PACK_CHUNK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_table(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(pa.py_buffer(data)).read_all()
