"""Stateful processing that keeps one small row per key in Spark's state store.

A micro-batch looks up only its own keys and those with expired timers, so its cost is independent of the
total number of keys. Spark saves the state with the job's checkpoint and restores it after a failure.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructField, StructType

from spokeflow.operators.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# A key's new state (None clears it) and the rows to emit for that key.
FoldResult = tuple[dict | None, list[dict]]

_STATE_NAME = "state"


class Fold(ABC):
    """Defines per-key state transitions. Rows and states are dicts; only the columns in the schemas are kept."""

    state_schema: str
    output_schema: str
    has_timers = False

    @abstractmethod
    def advance(self, state: dict | None, rows: Iterable[dict]) -> FoldResult:
        """Update a key's state with its rows from one micro-batch. The rows are unordered."""

    def levels(self, rows: pa.Table) -> pa.ChunkedArray | None:
        """Optionally return a change-detection value per row. A row that repeats its key's previous value must be a no-op."""
        return None

    def due(self, state: dict) -> int | None:
        """Return the watermark, in milliseconds, at which to call `expire`, or None for no timer."""
        return None

    def expire(self, state: dict) -> FoldResult:
        """Handle an expired timer. The returned state must not require another timer."""
        return state, []

    def expire_by(self, state: dict, watermark: int) -> FoldResult:
        """Like `expire`, for state whose entries expire separately. The returned state may set a timer after `watermark`."""
        return self.expire(state)


def fold_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    fold: Fold,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Apply `fold` to a stream per key, starting from `initial_state`, and return `key_cols` plus the fold's output.

    The job must be started with `keyed_state`, and a fold with timers requires a watermark on the stream.
    """
    processor = _FoldProcessor(
        fold, list(key_cols), StructType.fromDDL(fold.state_schema)
    )
    return df.groupBy(*key_cols).transformWithState(
        processor,
        _keyed_output_schema(df, key_cols, fold),
        "Append",
        "EventTime" if fold.has_timers else "None",
        None if initial_state is None else initial_state.groupBy(*key_cols),
    )


def read_checkpoint_states(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the keys and states as of the last committed batch of a job whose last stateful operator is `fold_by_key`."""
    return (
        spark.read.format("statestore")
        .load(checkpoint, stateVarName=_STATE_NAME)
        .select("key.*", "value.*")
    )


def fold_final_batch(
    state_df: DataFrame, batch_df: DataFrame, key_col: str, fold: Fold
) -> DataFrame:
    """Return what `fold_by_key` would emit from `state_df` if `batch_df` were the last batch and all timers then expired."""
    schema = _keyed_output_schema(batch_df, [key_col], fold)
    arrow_schema = to_arrow_schema(schema)

    def finalize_group(
        group_key: tuple, state_table: pa.Table, batch_table: pa.Table
    ) -> pa.Table:
        state, output_rows = fold.advance(
            next(iter(state_table.to_pylist()), None), batch_table.to_pylist()
        )
        if _get_timer_expiry(fold, state) is not None:
            output_rows += fold.expire(state)[1]
        return pa.Table.from_pylist(
            [row | {key_col: group_key[0].as_py()} for row in output_rows], arrow_schema
        )

    return (
        state_df.groupBy(key_col)
        .cogroup(batch_df.groupBy(key_col))
        .applyInArrow(finalize_group, schema)
    )


def _keyed_output_schema(
    df: DataFrame, key_cols: Sequence[str], fold: Fold
) -> StructType:
    key_fields = [StructField(name, df.schema[name].dataType) for name in key_cols]
    return StructType(key_fields + StructType.fromDDL(fold.output_schema).fields)


def _get_timer_expiry(fold: Fold, state: dict | None) -> int | None:
    return None if state is None else fold.due(state)


class _FoldProcessor(StatefulProcessor):
    """Adapts a `Fold` to `transformWithState`. Every state access is a JVM call, so only changes are written."""

    def __init__(self, fold: Fold, key_cols: list[str], state_schema: StructType):
        self._fold = fold
        self._keys = key_cols
        self._schema = state_schema

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle, self._saved = handle, handle.getValueState(
            _STATE_NAME, self._schema
        )

    def handleInitialState(self, key: tuple, initialState: Row, timerValues) -> None:
        self._replace(None, initialState.asDict())

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues
    ) -> Iterator[Row]:
        old_state = self._load()
        new_state, output_rows = self._fold.advance(old_state, map(Row.asDict, rows))
        self._replace(old_state, new_state)
        return self._rows(key, output_rows)

    def handleExpiredTimer(
        self, key: tuple, timerValues, expiredTimerInfo
    ) -> Iterator[Row]:
        new_state, output_rows = self._fold.expire_by(
            self._load(), timerValues.getCurrentWatermarkInMs()
        )
        self._save(new_state)
        if (expiry := _get_timer_expiry(self._fold, new_state)) is not None:
            self._handle.registerTimer(expiry)
        return self._rows(key, output_rows)

    def close(self) -> None:
        pass

    def _load(self) -> dict | None:
        values = self._saved.get()
        return None if values is None else dict(zip(self._schema.names, values))

    def _save(self, state: dict | None) -> None:
        if state is None:
            self._saved.clear()
        else:
            self._saved.update(tuple(state[name] for name in self._schema.names))

    def _replace(self, old_state: dict | None, new_state: dict | None) -> None:
        if new_state != old_state:
            self._save(new_state)
        old_expiry = _get_timer_expiry(self._fold, old_state)
        new_expiry = _get_timer_expiry(self._fold, new_state)
        if old_expiry not in (None, new_expiry):
            self._handle.deleteTimer(old_expiry)
        if new_expiry not in (None, old_expiry):
            self._handle.registerTimer(new_expiry)

    def _rows(self, key: tuple, output_rows: list[dict]) -> Iterator[Row]:
        return (Row(**(row | dict(zip(self._keys, key)))) for row in output_rows)
