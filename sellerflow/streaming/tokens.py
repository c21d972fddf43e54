"""Streaming token watch: token events taken in as they arrive, and the stores whose token is due for refresh.

Events may arrive out of order. Every report orders the events taken in so far by (event_at, event_id), so an
older event that arrives later never replaces a newer one.

A token sets a timer when it is taken in: the whole hour at which it will be due, unless it is replaced by then. Events
are stored by the period that their timer falls in. A run remembers how far it got, and the next one looks at the timers that
have gone off since and at the events that have arrived since, not at the whole history.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sellerflow.functions.columns import DEFAULT_AS_OF, as_of_literal, as_of_time
from sellerflow.functions.ordering import latest_by, previous_within
from sellerflow.session import new_run_dir
from sellerflow.sources.tables import read_table
from sellerflow.streaming.common import last_committed, run_available, table_stream, write_batch

EVENT_COLUMNS = ["event_id", "store_id", "token_expires_at", "event_at"]
_EVENT_DDL = "event_id long, store_id long, token_expires_at timestamp, event_at timestamp"
_TAKEN_DDL = f"{_EVENT_DDL}, timer timestamp, batch_id int, period int"
_REPORT_DDL = "event_id long, store_id long, token_expires_at timestamp, reported_at timestamp, batch_id int"
#: Days whose timers are stored together.
PERIOD_DAYS = 30


def latest_token_state(events: DataFrame) -> DataFrame:
    """Latest token event per store."""
    return latest_by(events, ["store_id"], ["event_at", "event_id"], ["token_expires_at", "event_at", "event_id"])


def due_from_state(stores: DataFrame, state: DataFrame, as_of=DEFAULT_AS_OF,
                   horizon: _dt.timedelta = _dt.timedelta(hours=1)) -> DataFrame:
    """Active stores whose expiry (from state, else the stored one) is before ``as_of + horizon``."""
    st = state.select(F.col("store_id").alias("_sid"), F.col("token_expires_at").alias("_exp"),
                      F.col("event_at").alias("last_event_at"))
    j = stores.join(st, stores.id == st._sid, "left")
    expiry = F.when(F.col("_sid").isNotNull(), F.col("_exp")).otherwise(F.col("token_expires_at"))
    end = as_of_literal(as_of) + F.make_dt_interval(secs=F.lit(horizon.total_seconds()))
    return j.filter(F.col("is_active") & expiry.isNotNull() & (expiry < end)).select(
        F.col("id").alias("store_id"), expiry.alias("token_expires_at"), "last_event_at")


def _whole_hour(column: str) -> Column:
    """The UTC hour that a time lies in, whatever the session time zone is."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(column) / 3600) * 3600)


def _timer() -> Column:
    """The first whole hour at which an event's token is in force and expires within the hour after.

    For an event that leaves no token, the first whole hour at which it counts.
    """
    begun = _whole_hour("event_at")
    in_force = F.when(begun == F.col("event_at"), begun).otherwise(begun + F.make_dt_interval(hours=F.lit(1)))
    return F.greatest(in_force, _whole_hour("token_expires_at"))


def _period(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / (PERIOD_DAYS * 86400)).cast("int")


def first_due(events: DataFrame, stores: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tokens of active stores that became due for a refresh at a whole hour up to ``as_of``, with that hour.

    A token is due when its timer goes off, unless the store's next event comes by then. So no hour needs to be played
    through: the hour follows from the token's own times, and one look at the next event decides.
    """
    newest_first = [-F.unix_micros("event_at"), -F.col("event_id")]
    timed = previous_within(events.select(*EVENT_COLUMNS).distinct(), ["store_id"], newest_first, "event_at", name="following")
    due = timed.where("token_expires_at is not null").withColumn("reported_at", _timer())
    due = due.where((F.col("reported_at") <= as_of_literal(as_of))
                    & (F.col("following").isNull() | (F.col("following") > F.col("reported_at"))))
    active = stores.where("is_active").select(F.col("id").alias("store_id")).distinct()
    return due.join(active, "store_id", "left_semi").select("event_id", "store_id", "token_expires_at", "reported_at")


def start_token_watch(spark: SparkSession, data_dir: str, sink_dir: str, checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None, every: str | None = None):
    """Take token events into ``sink_dir``: everything available now, or on a schedule such as ``"1 hour"``.

    All events are kept, those of the future too, so that reports for any later time find theirs.
    """
    stream = table_stream(spark, data_dir, "token_events", max_files_per_trigger).select(*EVENT_COLUMNS)
    return run_available(stream, lambda arrived, batch_id: write_events(spark, arrived, sink_dir, batch_id),
                         checkpoint or f"{sink_dir}/_checkpoint", every=every)


def write_events(spark: SparkSession, arrived: DataFrame, sink_dir: str, batch_id: int) -> None:
    """Store a micro-batch of token events with their timers."""
    timed = arrived.withColumn("timer", _timer())
    write_batch(spark, timed.withColumn("period", _period(F.col("timer"))), f"{sink_dir}/events", batch_id, ["period"])


def taken_events(spark: SparkSession, sink_dir: str) -> tuple[DataFrame, int]:
    """All token events taken in so far, and their last batch."""
    batch = last_committed(spark, f"{sink_dir}/events")
    if batch < 0:
        return spark.createDataFrame([], _TAKEN_DDL), batch
    return spark.read.schema(_TAKEN_DDL).parquet(f"{sink_dir}/events").where(F.col("batch_id") <= batch), batch


def _last_run(spark: SparkSession, runs: str) -> tuple[int, Row | None]:
    """The number of the last finished run, the time that it was for (``as_of``) and the last batch it knew (``events``)."""
    run = last_committed(spark, runs)
    return run, spark.read.schema("as_of string, events int").parquet(f"{runs}/batch_id={run}").first() if run >= 0 else None


def _finish_run(spark: SparkSession, runs: str, run: int, as_of, batch: int) -> None:
    write_batch(spark, spark.createDataFrame([(as_of_time(as_of).isoformat(), batch)], "as_of string, events int"), runs, run)


def _since(events: DataFrame, last: Row | None, time: str) -> DataFrame:
    """Events whose ``time`` (``event_at`` or ``timer``) came after the last run, and those that arrived after it."""
    if last is None:
        return events
    until = as_of_literal(last["as_of"])
    # No timer goes off before its event, so both times lie in this period or later ones.
    return events.where(((F.col("period") >= _period(until)) & (F.col(time) > until)) | (F.col("batch_id") > last["events"]))


def current_token_state(spark: SparkSession, events: DataFrame, batch: int, sink_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest token event per store at ``as_of``, from the state that the last run stored and the events since.

    A run for a time before the last one's goes through all events and stores nothing.
    """
    runs, states = f"{sink_dir}/state_runs", f"{sink_dir}/states"
    run, last = _last_run(spark, runs)
    known = events.where(F.col("event_at") <= as_of_literal(as_of))
    if last and as_of_time(last["as_of"]) > as_of_time(as_of):
        return latest_token_state(known)
    known = _since(known, last, "event_at").select(*EVENT_COLUMNS)
    if last:
        known = known.unionByName(spark.read.schema(_EVENT_DDL).parquet(f"{states}/batch_id={run}"))
    # A state without its mark is left from a run that was cut short.
    run = max(run, last_committed(spark, states)) + 1
    write_batch(spark, latest_token_state(known), states, run)
    _finish_run(spark, runs, run, as_of, batch)
    return spark.read.schema(_EVENT_DDL).parquet(f"{states}/batch_id={run}")


def write_due_reports(spark: SparkSession, events: DataFrame, batch: int, stores: DataFrame, sink_dir: str, as_of=DEFAULT_AS_OF) -> None:
    """Write the tokens that have become due since the last run to ``reports``, each token once.

    Only stores are looked at that have a timer gone off or a new event since, and of their events only those from the
    first such token on.
    """
    runs, reports = f"{sink_dir}/report_runs", f"{sink_dir}/reports"
    run, last = _last_run(spark, runs)
    waiting = _since(events, last, "timer").where((F.col("timer") <= as_of_literal(as_of)) & F.col("token_expires_at").isNotNull())
    first = waiting.agg(F.min(_period(F.col("event_at")))).first()[0]
    written = last_committed(spark, reports)
    this = max(run, written) + 1
    if first is not None:
        near = events.where(F.col("period") >= first).join(waiting.select("store_id").distinct(), "store_id", "left_semi")
        new = first_due(near, stores, as_of).join(waiting.select("event_id").distinct(), "event_id", "left_semi")
        if written > run:
            # Reports without their mark are left from a run that was cut short, or was for an earlier time.
            unmarked = spark.read.schema(_REPORT_DDL).parquet(reports).where(F.col("batch_id").between(run + 1, written))
            new = new.join(unmarked.select("event_id"), "event_id", "left_anti")
        write_batch(spark, new, reports, this)
    if last is None or as_of_time(last["as_of"]) <= as_of_time(as_of):
        _finish_run(spark, runs, this, as_of, batch)


def token_expiry_stream(spark: SparkSession, data_dir: str, sink_dir: str | None = None, as_of=DEFAULT_AS_OF,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the token watch over the available events and report the stores due for refresh at ``as_of``."""
    sink_dir = sink_dir or new_run_dir(spark, "token_expiry_stream")
    start_token_watch(spark, data_dir, sink_dir, max_files_per_trigger=max_files_per_trigger)
    events, batch = taken_events(spark, sink_dir)
    return due_from_state(read_table(spark, data_dir, "stores"), current_token_state(spark, events, batch, sink_dir, as_of), as_of)


def token_due_reports(spark: SparkSession, data_dir: str, sink_dir: str | None = None, as_of=DEFAULT_AS_OF,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Report the stores whose token has become due for a refresh at each whole hour up to ``as_of``.

    Made to run every hour with the same ``sink_dir``: a run takes in the events that have arrived and writes the
    tokens that became due since the last run to ``reports``, each token once. Hours that were missed are
    made up for. Returns all reports up to ``as_of`` as the events known by now have them; only a caller who reads them
    has the whole history gone through.
    """
    sink_dir = sink_dir or new_run_dir(spark, "token_due_reports")
    start_token_watch(spark, data_dir, sink_dir, max_files_per_trigger=max_files_per_trigger)
    events, batch = taken_events(spark, sink_dir)
    stores = read_table(spark, data_dir, "stores")
    write_due_reports(spark, events, batch, stores, sink_dir, as_of)
    return first_due(events, stores, as_of)


TOKEN_DUE_REPORTS_SQL = """
WITH hours AS (SELECT unnest(generate_series(
  (SELECT date_trunc('hour', min(event_at)) FROM token_events), TIMESTAMPTZ '2026-01-01 00:00:00+00', INTERVAL 1 HOUR)) AS hour),
spans AS (SELECT *, lead(event_at) OVER (PARTITION BY store_id ORDER BY event_at, event_id) AS following FROM token_events)
SELECT e.event_id, e.store_id, e.token_expires_at, min(h.hour) AS reported_at
FROM spans e JOIN hours h ON e.event_at <= h.hour AND (e.following IS NULL OR e.following > h.hour)
WHERE e.token_expires_at < h.hour + INTERVAL 1 HOUR AND e.store_id IN (SELECT id FROM stores WHERE is_active)
GROUP BY ALL
"""


TOKEN_EXPIRY_STREAM_SQL = """
WITH e AS (
  SELECT * FROM token_events WHERE event_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY event_at DESC, event_id DESC) = 1),
j AS (
  SELECT s.id AS store_id, s.is_active,
         CASE WHEN e.store_id IS NOT NULL THEN e.token_expires_at ELSE s.token_expires_at END AS token_expires_at,
         e.event_at AS last_event_at
  FROM stores s LEFT JOIN e ON e.store_id = s.id)
SELECT store_id, token_expires_at, last_event_at FROM j
WHERE is_active AND token_expires_at IS NOT NULL AND token_expires_at < TIMESTAMPTZ '2026-01-01 01:00:00+00'
"""
