"""Logs that let streaming jobs handle late-arriving rows without scanning the full history in every batch."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricewatch.functions.dates import utc_time
from pricewatch.operators.dedup import get_latest_by_key
from pricewatch.operators.joins import semi_join, lacking_key, lookup
from pricewatch.schemas import SERIES_KEY, column_types
from pricewatch.sources.versioned import KeyedTable, AppendOnlyTable
from pricewatch.sources.workspace import materialize

# Lookback window for finding a late row's predecessor. The full log is scanned only if none is found within it.
_RECENT_WINDOW = timedelta(days=7)


def open_write_optimized_table(
    spark: SparkSession, path: str, key_cols: Sequence[str], schema: str | None = None
) -> KeyedTable:
    """Open a keyed table with infrequent compaction, for output that batches write but do not read."""
    return KeyedTable(spark, path, key_cols, schema, full_every=1024)


def to_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since ``datetime.min``, independent of the session time zone."""
    return (timestamp - utc_time(datetime.min)).cast("bigint")


class TimeIndexedLog:
    """A log that records each commit's maximum ``time_col`` value in its name, so reads can skip older commits."""

    def __init__(self, spark: SparkSession, path: str, schema: str, time_col: str):
        self._table = AppendOnlyTable(spark, path, schema)
        self._time = time_col

    def append(self, df: DataFrame, tag: str) -> DataFrame:
        """Append ``df`` unless ``tag`` is already committed, and return the committed rows."""
        if matching_tags := [
            commit_tag
            for commit_tag in self._table.tags()
            if commit_tag.rpartition(".")[0] == tag
        ]:
            return self._table.read(matching_tags)
        df = materialize(df, self._table.spark)
        return self._table.append(
            df, f"{tag}.{df.agg(to_seconds(F.max(self._time))).first()[0] or 0}"
        )

    def reaching(self, df: DataFrame, timestamp: Column) -> DataFrame:
        """Read the commits with data at or after the minimum ``timestamp`` in ``df``. May include earlier rows."""
        tags = self._table.tags()
        start = df.agg(to_seconds(F.min(timestamp))).first()[0] if tags else None
        return self._table.read(
            {
                tag
                for tag in tags
                if start is not None and int(tag.rpartition(".")[2]) >= start
            }
        )

    def read(self) -> DataFrame:
        return self._table.read()


class SeriesBatch(NamedTuple):
    """A batch's new rows (``arrived``) and the logged rows to reprocess because of late data (``overtaken``).

    ``late`` holds each series with late data and the ``earliest`` time of its new rows, or None if there are none.
    """

    arrived: DataFrame
    overtaken: DataFrame
    late: DataFrame | None


class SeriesLog:
    """A log of all observations, plus the latest one per series. ``order_cols`` is a timestamp and a unique ID."""

    def __init__(
        self, spark: SparkSession, base_dir: str, schema: str, order_cols: Sequence[str]
    ):
        self._columns = list(column_types(schema))
        self._order = order_cols
        self._time = col(order_cols[0])
        self._log = TimeIndexedLog(
            spark, f"{base_dir}/observations", schema, order_cols[0]
        )
        self._last = KeyedTable(
            spark, f"{base_dir}/last_observations", SERIES_KEY, schema
        )

    def append(self, observations_df: DataFrame, tag: str) -> SeriesBatch:
        """Deduplicate against the log and append the new rows. Call ``finish`` after committing downstream writes."""
        df = observations_df.select(self._columns).distinct()
        late_df = None
        if self._last.commits():
            df = materialize(df, self._last.spark)
            df = lacking_key(
                df,
                self._log.reaching(self._late_series(df), col("earliest")),
                self._order,
            )
        new_df = self._log.append(df, tag)
        if self._last.commits():
            late_df = materialize(self._late_series(new_df))
        if late_df is None or late_df.isEmpty():
            return SeriesBatch(new_df, new_df.limit(0), None)
        replay_df = lookup(
            self._log.reaching(late_df, col("earliest")), late_df, SERIES_KEY
        ).filter(self._time >= col("earliest"))
        return SeriesBatch(
            new_df,
            materialize(
                lacking_key(replay_df, new_df, self._order).select(self._columns)
            ),
            late_df,
        )

    def last_before(self, batch: SeriesBatch) -> DataFrame:
        """For each series in the batch, return the last logged row before its new and reprocessed rows, if any."""
        latest_df = semi_join(self._last.read(), batch.arrived, SERIES_KEY)
        if batch.late is None:
            return latest_df
        lookback_start = col("earliest") - _RECENT_WINDOW
        recent_df = self._before(
            self._log.reaching(batch.late, lookback_start), batch.late
        )
        previous_df = materialize(recent_df.filter(self._time >= lookback_start))
        unmatched_df = materialize(lacking_key(batch.late, previous_df, SERIES_KEY))
        if not unmatched_df.isEmpty():
            previous_df = previous_df.unionByName(
                self._before(self._log.read(), unmatched_df)
            )
        return lacking_key(latest_df, batch.late, SERIES_KEY).unionByName(
            previous_df.select(self._columns)
        )

    def finish(self, batch: SeriesBatch, tag: str) -> None:
        self._last.upsert(
            get_latest_by_key(
                batch.arrived.unionByName(batch.overtaken), SERIES_KEY, self._order
            ),
            tag,
        )

    def _late_series(self, df: DataFrame) -> DataFrame:
        earliest_df = df.groupBy(*SERIES_KEY).agg(F.min(self._time).alias("earliest"))
        late_df = (
            self._last.read()
            .join(earliest_df, list(SERIES_KEY))
            .filter(self._time >= col("earliest"))
        )
        return late_df.select(*SERIES_KEY, "earliest")

    def _before(self, log_df: DataFrame, late_df: DataFrame) -> DataFrame:
        return get_latest_by_key(
            lookup(log_df, late_df, SERIES_KEY).filter(self._time < col("earliest")),
            SERIES_KEY,
            self._order,
        )
