"""Event-time ordering for order-dependent batch handlers, regardless of ingestion order.

A job's rows are stored in a narrow history table. Usually a batch is newer than all of them, and the handler
needs only its own state. When a row arrives late, only its key is rewound to that time: the key's
output since then is retracted, and its rows from then on are replayed through the handler.

By default lateness is unbounded, so the full history is retained. A job with a lateness limit prunes the history
that no row within that limit can need, and routes rows older than the pruned horizon to a separate table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthfeed.functions.times import epoch_hours_of_day, epoch_hours_since, micros
from hearthfeed.operators.ranking import latest_per_key
from hearthfeed.operators.rows import filter_by_batch_keys
from hearthfeed.operators.skew import join_skewed
from hearthfeed.schema.tables import Attribute, Table
from hearthfeed.sources.periods import repartition_by_period
from hearthfeed.sources.store import Transaction, Snapshot
from hearthfeed.streaming.runner import BatchHandler
from hearthfeed.workspace import staged


@dataclass(frozen=True)
class Rewind:
    """The `keys` to roll back to `since`, with each key's latest earlier row, if any, in `last_before`."""

    keys: DataFrame
    since_micros: int
    last_before: DataFrame

    @property
    def since(self) -> Column:
        return F.timestamp_micros(F.lit(self.since_micros))

    def withdraw(self, txn: Transaction, table: Table, is_later: Column) -> None:
        """Delete these keys' rows that match `is_later`. Only day partitions from `since` onward are rewritten."""

        def drop_retracted_rows(df: DataFrame) -> DataFrame:
            later_rows = df.filter(is_later)
            unaffected = join_skewed(
                later_rows,
                self.keys,
                self.keys.columns,
                "left_anti",
                spread_by=df.columns,
            )
            return repartition_by_period(
                df.filter(~is_later).unionByName(unaffected), table
            )

        txn.update_hours(
            table, epoch_hours_since(self.since_micros), drop_retracted_rows
        )


RewindStep = Callable[[Transaction, Rewind], None]


@dataclass(frozen=True)
class ArrivalOrder:
    """Orders a job's rows within each `key` by `received_at` and the `tie_breakers`.

    The last tie-breaker is the row id. `memory` is an optional lookback window: rows further apart are independent.
    """

    job: str
    attributes: tuple[Attribute, ...]
    key: tuple[str, ...]
    tie_breakers: tuple[str, ...]
    memory: timedelta | None = None

    @property
    def history(self) -> Table:
        """The deduplicated table of rows that the job has processed.

        With `memory` set, a late row needs only the surrounding days, so the table is partitioned by day.
        Otherwise it may need any row with the same key, so the table is bucketed by key.
        """
        name = f"{self.job}_history"
        if self.memory is not None:
            return Table(name, self.attributes, day_of="received_at")
        return Table(
            name,
            self.attributes,
            (*self.key, *self.tie_breakers),
            self.key,
            sorted_by=("received_at",),
        )

    @property
    def too_late(self) -> Table:
        """The table of rows that were older than the horizon when ingested. Some may duplicate processed rows."""
        return Table(f"{self.job}_too_late", self.attributes)

    @property
    def tables(self) -> tuple[Table, Table]:
        """The tables that the ordering logic appends to."""
        return self.history, self.too_late

    def horizon_micros(self, snapshot: Snapshot) -> int | None:
        """Return the time before which the history has been pruned, or None if it never was."""
        return snapshot.marks.get(f"horizon:{self.job}")

    def newest_micros(self, snapshot: Snapshot) -> int | None:
        """Return the maximum `received_at` seen so far."""
        return snapshot.marks.get(f"newest:{self.job}")

    def clock_micros(self, snapshot: Snapshot) -> int | None:
        """Return the watermark up to which output has been emitted. Rows received at or before it are late."""
        return snapshot.marks.get(f"clock:{self.job}")

    def advance_clock(self, txn: Transaction, to_micros: int) -> None:
        _advance_watermark(txn, f"clock:{self.job}", to_micros)

    def enforce(
        self,
        handler: BatchHandler,
        rewind: RewindStep,
        max_lateness: timedelta | None = None,
    ) -> BatchHandler:
        """Wrap `handler` so that it receives deduplicated rows in per-key order; rows within a batch are unsorted.

        When late rows require a replay, `rewind` is called first to roll the job's tables back to that time.

        With `max_lateness`, a row is guaranteed to be processed only if it lags the newest by at most that interval.
        The history is then pruned once per interval, to under two intervals plus the latest earlier row per key.
        """
        if max_lateness is not None and max_lateness <= timedelta(0):
            raise ValueError(
                f"the limit on lateness must be positive, not {max_lateness}"
            )

        def process_in_order(txn: Transaction, batch: DataFrame) -> None:
            with staged(batch.dropDuplicates([self.tie_breakers[-1]])) as deduplicated:
                self._take(txn, self._in_time(txn, deduplicated), handler, rewind)
            if max_lateness is not None:
                self._trim(txn, micros(max_lateness))

        return process_in_order

    def _take(
        self,
        txn: Transaction,
        batch: DataFrame,
        handler: BatchHandler,
        rewind: RewindStep,
    ) -> None:
        received_micros = F.unix_micros("received_at")
        id_column = self.tie_breakers[-1]
        min_micros, max_micros = batch.agg(
            F.min(received_micros), F.max(received_micros)
        ).first()
        if min_micros is None:
            return
        watermark = self.clock_micros(txn)
        snapshot = txn.so_far()
        _advance_watermark(txn, f"newest:{self.job}", max_micros)
        self.advance_clock(txn, max_micros)
        if watermark is None or min_micros > watermark:
            self._remember(txn, batch)
            handler(txn, batch)
            return
        late_rows = batch.filter(received_micros <= watermark)
        duplicates = filter_by_batch_keys(
            self._history_of(snapshot, late_rows, min_micros), late_rows, id_column
        )
        with staged(batch.join(duplicates, id_column, "left_anti")) as new_rows:
            self._remember(txn, new_rows)
            self._step_back(
                txn,
                snapshot,
                new_rows,
                new_rows.filter(received_micros <= watermark),
                handler,
                rewind,
            )

    def _in_time(self, txn: Transaction, batch: DataFrame) -> DataFrame:
        """Append rows older than the horizon to the `too_late` table, and return the rest."""
        horizon = self.horizon_micros(txn)
        if horizon is None:
            return batch
        if not (too_late_rows := batch.filter(_received_before(horizon))).isEmpty():
            txn.append(self.too_late, too_late_rows)
        return batch.filter(~_received_before(horizon))

    def _trim(self, txn: Transaction, interval_micros: int) -> None:
        """Advance the horizon by whole intervals, and prune older rows that no rewind can need."""
        max_micros = self.newest_micros(txn)
        previous_horizon = self.horizon_micros(txn)
        if max_micros is None:
            return
        horizon = (max_micros // interval_micros - 1) * interval_micros
        if previous_horizon is not None and horizon <= previous_horizon:
            return
        txn.marks[f"horizon:{self.job}"] = horizon
        if self.memory is None:
            df = txn.read(self.history)
            with staged(
                df.filter(~_received_before(horizon)).unionByName(
                    self._last_before(df, horizon)
                )
            ) as retained:
                txn.replace(self.history, retained)
        else:
            cutoff = horizon - micros(self.memory)
            hours = range(
                epoch_hours_of_day(date.min).start, epoch_hours_since(cutoff).start + 1
            )
            txn.update_hours(
                self.history, hours, lambda df: df.filter(~_received_before(cutoff))
            )

    def _step_back(
        self,
        txn: Transaction,
        snapshot: Snapshot,
        new_rows: DataFrame,
        late_rows: DataFrame,
        handler: BatchHandler,
        rewind: RewindStep,
    ) -> None:
        since = late_rows.agg(F.min(F.unix_micros("received_at"))).first()[0]
        if since is None:
            handler(txn, new_rows)
            return
        with staged(late_rows.select(*self.key).distinct()) as keys:
            key_history = self._history_of(
                snapshot,
                keys,
                None if self.memory is None else since - micros(self.memory),
            )
            with staged(self._last_before(key_history, since)) as last_before:
                rewind(txn, Rewind(keys, since, last_before))
            with staged(
                new_rows.unionByName(key_history.filter(~_received_before(since)))
            ) as replay_batch:
                handler(txn, replay_batch)

    def _last_before(self, df: DataFrame, time_micros: int) -> DataFrame:
        return latest_per_key(
            df.filter(_received_before(time_micros)),
            self.key,
            ["received_at", *self.tie_breakers],
        )

    def _remember(self, txn: Transaction, df: DataFrame) -> None:
        txn.append(
            self.history,
            repartition_by_period(df, self.history) if self.history.day_of else df,
        )

    def _history_of(
        self, snapshot: Snapshot, df: DataFrame, since_micros: int | None
    ) -> DataFrame:
        """Return the history rows for the keys in `df`, from `since_micros` onward if it is given."""
        if self.history.merge_key:
            matched = snapshot.lookup(self.history, df)
        else:
            recent = snapshot.read(self.history, epoch_hours_since(since_micros))
            keys = df.select(*self.key).distinct()
            matched = join_skewed(
                recent, keys, self.key, "left_semi", spread_by=self.tie_breakers
            )
        return (
            matched
            if since_micros is None
            else matched.filter(~_received_before(since_micros))
        )


def _received_before(time_micros: int) -> Column:
    return F.col("received_at") < F.timestamp_micros(F.lit(time_micros))


def _advance_watermark(txn: Transaction, key: str, value: int) -> None:
    txn.marks[key] = max(value, txn.marks.get(key, value))
