"""Buffer records from multiple streams until they can be processed in a single global order.

Spark splits each source into micro-batches independently, so one side may run far ahead of another.
Records are therefore buffered in a table next to the checkpoint:

- An application that drains its input releases all records at the end. Its result is independent
  of how the input was split into files and batches, and of their arrival order.
- In ``follow`` mode it releases records below the watermark, the position that every source has
  reached. A source idle for the application's ``patience`` timeout is excluded from the watermark.

A record that arrives after later ones were released is still emitted, flagged in ``IS_LATE``.
"""

from __future__ import annotations

import time
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from keytide.operators.sides import SIDE_COL
from keytide.sources.stored_table import BatchId, StoredTable
from keytide.streaming.application import Application, BatchHandler

IS_LATE = "_behind"

_POSITION = "_position"
_EMPTY_RANGE = (0, -1)


@dataclass(frozen=True)
class _Progress:
    """Metadata stored with each commit of the buffer table. Position ranges are inclusive."""

    reached: dict[str, int] = field(default_factory=dict)
    waiting: tuple[int, int] | None = None
    releasing: tuple[int, int] | None = None
    """The range being released. Set only on commits that release rows without adding any."""
    released: int | None = None
    """The highest position released so far."""
    has_output: bool = False


class WaitingRoom:
    """Passes records to ``handle`` in batches of increasing ``position``, a 64-bit integer.

    A source is one of the ``sides``, or one value of that side's ``partition`` columns. Each source
    is expected to deliver in order. Releases are committed before they are processed, so after a
    failure the same records are replayed with the same batch ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        app: Application,
        sides: Sequence[str],
        position: Column,
        handle: BatchHandler,
        partition: Sequence[str] = (),
    ):
        self._app = app
        self._sides = sides
        self._position = position
        self._handle = handle
        self._feed = concat_ws("/", SIDE_COL, *partition)
        self._table = StoredTable(spark, f"{app.home(spark)}/waiting")
        self._handled = 0
        self._busy_until = started_at = time.monotonic()
        self._heard_at: dict[str, float] = defaultdict(lambda: started_at)

    def run(
        self,
        stream: DataFrame,
        wrap_handler: Callable[[BatchHandler], BatchHandler] | None = None,
    ) -> None:
        """Run the application on ``stream``, using ``wrap_handler`` to preprocess batches if given."""
        handler = wrap_handler(self.admit) if wrap_handler else self.admit
        self._app.run(
            stream, handler, tick=self._release_if_idle if self._app.follow else None
        )
        if not self._app.follow:
            self._release(before=None)
        if not self._progress().has_output:
            self._table.note(
                asdict(
                    replace(self._progress(), releasing=_EMPTY_RANGE, has_output=True)
                )
            )
            self._finish_release()
        self._clear_if_empty()

    def admit(self, records: DataFrame, batch: BatchId) -> None:
        """Buffer a micro-batch and, in ``follow`` mode, release records below the watermark."""
        arrived_at = time.monotonic()
        self._finish_release()
        if not self._table.holds(batch):
            self._heard_at.update(
                dict.fromkeys(self._store(records, batch), arrived_at)
            )
        if self._app.follow:
            max_positions = self._progress().reached
            unseen_sides = set(self._sides) - {
                source.split("/")[0] for source in max_positions
            }
            active_positions = [
                max_positions.get(source)
                for source in (*max_positions, *unseen_sides)
                if arrived_at - self._heard_at[source] < self._app.patience
            ]
            if None not in active_positions:
                self._release(before=min(active_positions, default=None))
        self._busy_until = time.monotonic()

    def _progress(self) -> _Progress:
        head = self._table.head()
        return _Progress(**head.notes) if head else _Progress()

    def _rows(self, position_range: tuple[int, int]) -> DataFrame:
        return self._table.read().filter(col(_POSITION).between(*position_range))

    def _store(self, records: DataFrame, batch: BatchId) -> list[str]:
        """Add the records to the buffer and return the sources they came from."""
        progress = self._progress()
        is_late = (self._position <= lit(progress.released)).eqNullSafe(True)
        df = records.withColumns({_POSITION: self._position, IS_LATE: is_late})
        source_ranges = (
            df.groupBy(self._feed).agg(F.min(_POSITION), F.max(_POSITION)).collect()
        )

        max_positions = dict(progress.reached)
        bounds = list(progress.waiting or ())
        for source, low, high in source_ranges:
            max_positions[source] = max(high, max_positions.get(source, high))
            bounds += [low, high]
        pending_range = (min(bounds), max(bounds)) if bounds else None
        metadata = asdict(
            replace(
                progress, reached=max_positions, waiting=pending_range, releasing=None
            )
        )
        if progress.releasing is None:
            self._table.append(df, batch, notes=metadata)
        else:
            pending_records = self._rows(progress.waiting or _EMPTY_RANGE)
            self._table.start_over(
                df.unionByName(pending_records), batch, notes=metadata
            )
            self._table.discard_own_commits()
        return [source for source, _, _ in source_ranges]

    def _clear_if_empty(self) -> None:
        """Truncate a fully released buffer now, since later runs may not delete this run's data."""
        progress = self._progress()
        if progress.waiting is None and self._handled == self._table.head().number:
            metadata = asdict(replace(progress, releasing=None))
            self._table.start_over(self._table.read().limit(0), notes=metadata)
            self._table.discard_own_commits()

    def _release_if_idle(self) -> None:
        if time.monotonic() - self._busy_until >= self._app.patience:
            self._release(before=None)

    def _release(self, before: int | None) -> None:
        self._finish_release()
        progress = self._progress()
        first, last = progress.waiting or _EMPTY_RANGE
        cutoff = last if before is None else min(last, before - 1)
        if cutoff >= first:
            new_progress = _Progress(
                progress.reached,
                waiting=(cutoff + 1, last) if cutoff < last else None,
                releasing=(first, cutoff),
                released=(
                    cutoff
                    if progress.released is None
                    else max(cutoff, progress.released)
                ),
                has_output=True,
            )
            self._table.note(asdict(new_progress))
            self._finish_release(
                in_order=progress.released is None or first > progress.released
            )

    def _finish_release(self, in_order: bool = False) -> None:
        head = self._table.head()
        release_range = self._progress().releasing
        if release_range is not None and head.number != self._handled:
            batch = BatchId(self._app.signature(self._table.spark), head.number)
            df = self._rows(release_range).drop(_POSITION)
            # A literal false lets Spark optimize away the downstream scan for late records.
            self._handle(df.withColumn(IS_LATE, lit(False)) if in_order else df, batch)
            self._handled = head.number
