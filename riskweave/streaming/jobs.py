"""Streaming jobs over an incident feed delivered as Parquet files.

Every job reads ``readStream`` from a folder of Parquet files (optionally a
file-name glob), keeps its progress in a checkpoint folder, and can be
stopped and restarted at any point: Spark's checkpoint fixes which files
make up each micro-batch, state stores hold repeat-removal digests and
running aggregates, and sinks are idempotent per batch id.

Repeats are removed with streaming ``dropDuplicates`` on the 128-bit
fingerprint of the cleaned row, so the state holds 16-byte keys, not rows,
and a repeat arriving weeks later is still recognised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskweave.config import materialize
from riskweave.functions.parse import label_or_unknown, row_digest
from riskweave.operators import scoring
from riskweave.operators.canonical import canonical_columns, is_valid
from riskweave.operators.cleaning import DIGEST, cleaned_rows
from riskweave.operators.history import arrival_day, band_changes, cumulative_scores
from riskweave.operators.quality import DAY_MICROS, feed_latency
from riskweave.schema import FREE_TEXT_COLUMNS, TOTAL_COLUMNS
from riskweave.streaming import tables as st

HOUR_SECONDS = 3600
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"


def incident_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw incident records arriving as Parquet files in ``source_dir``.

    The schema is taken from the files already present (metadata only), so
    nothing is inferred per batch.
    """
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    schema = reader.parquet(source_dir).schema
    stream = spark.readStream.schema(schema)
    if glob:
        stream = stream.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(source_dir)


def distinct_cleaned(stream: DataFrame) -> DataFrame:
    """Cleaned rows, each distinct whole row once however late its repeat arrives."""
    rows = cleaned_rows(stream)
    return rows.withColumn(DIGEST, row_digest(rows)).dropDuplicates([DIGEST])


def _valid(stream: DataFrame) -> DataFrame:
    """Canonical columns of the distinct valid rows; invalid ones never enter the state."""
    rows = cleaned_rows(stream)
    rows = rows.select(*[e.alias(n) for n, e in canonical_columns().items()], row_digest(rows).alias(DIGEST))
    return rows.filter(is_valid()).dropDuplicates([DIGEST]).drop(DIGEST)


def _start(df: DataFrame, mode: str, checkpoint: str, sink, available_now: bool) -> StreamingQuery:
    """Start a query whose state is kept on local disks by RocksDB, unless the session names a store of its own.

    The state has a fingerprint of every row ever received, which Spark's
    default store would hold on the heap.  A query takes its settings when it
    starts, so the session's own are put back; a restart keeps the store of its checkpoint.
    """
    conf = df.sparkSession.conf
    store = conf.get(STATE_STORE)
    if not store.endswith(".HDFSBackedStateStoreProvider"):
        return _begin(df, mode, checkpoint, sink, available_now)
    conf.set(STATE_STORE, f"{STATE_PACKAGE}.RocksDBStateStoreProvider")
    try:
        return _begin(df, mode, checkpoint, sink, available_now)
    finally:
        conf.set(STATE_STORE, store)


def _begin(df: DataFrame, mode: str, checkpoint: str, sink, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if callable(sink):
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").option("path", sink).start()


def stream_clean_incidents(stream: DataFrame, out_dir: str, checkpoint: str,
                           drop=FREE_TEXT_COLUMNS, available_now: bool = True) -> StreamingQuery:
    """Append distinct cleaned rows to a Parquet table folder (exactly once per row).

    Output columns are fixed in advance: every input column except ``drop``
    (free text and citations); no column is dropped for being empty.  Rows that differed only in
    dropped text appear once per distinct text.
    """
    rows = distinct_cleaned(stream)
    keep = [c for c in stream.columns if c not in set(drop)]
    return _start(rows.select(*keep), "append", checkpoint, out_dir, available_now)


def stream_country_totals(stream: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Running per-country totals, published as a snapshot after every batch."""
    totals = scoring.country_totals(_valid(stream))

    def publish(batch: DataFrame, batch_id: int) -> None:
        st.write_batch(batch, out_dir, batch_id)

    return _start(totals, "complete", checkpoint, publish, available_now)


def stream_safety_index(stream: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True, alerts_dir: str | None = None) -> StreamingQuery:
    """The full safety index after every batch, scored from the running totals.

    Totals are complete-mode state (one row per country); each batch's
    snapshot of them is scored with fresh maxima and published whole.  With
    ``alerts_dir``, countries whose band differs from the previous published
    snapshot are appended there too (country, batchId, bandBefore, bandAfter,
    indexAfter): an alert feed of band changes.
    """
    totals = scoring.country_totals(_valid(stream))

    def publish(batch: DataFrame, batch_id: int) -> None:
        st.write_batch(scoring.ranked_index(scoring.score_totals(batch)), out_dir, batch_id)
        if alerts_dir:
            spark = batch.sparkSession
            earlier = [i for i in st.committed_batches(spark, out_dir) if i < batch_id]
            if earlier:
                before = spark.read.parquet(st.batch_path(out_dir, earlier[-1])).select(
                    "country", F.col("riskLevel").alias("bandBefore"))
                now = spark.read.parquet(st.batch_path(out_dir, batch_id))
                changes = (now.join(before, "country")
                              .filter(F.col("bandBefore") != F.col("riskLevel"))
                              .select("country", F.lit(batch_id).cast("bigint").alias("batchId"), "bandBefore",
                                      F.col("riskLevel").alias("bandAfter"),
                                      F.col("safetyIndex").alias("indexAfter")))
                st.write_batch(changes, alerts_dir, batch_id)

    return _start(totals, "complete", checkpoint, publish, available_now)


def stream_band_alerts(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the changes of risk bands after each day of arrivals to ``{out_dir}/alerts``.

    After every UTC day of ``received_at`` the index is scored over all rows
    received so far, and each country whose band differs from the day before
    gives one alert; its first band is one too.  A batch may hold several days,
    in any order, but a day mustn't be split between batches, nor come after a
    later one.

    Totals so far are kept in ``{out_dir}/totals``, one row per country.  A batch
    that runs again after a failure finds its alerts published and leaves them
    as they are.  Repeats of a row arrive on its own day, so fingerprints
    older than a day leave the state.
    """
    rows = cleaned_rows(stream)
    columns = {**canonical_columns(), "day": arrival_day(), "received_at": F.col("received_at")}
    rows = rows.select(*[e.alias(n) for n, e in columns.items()], row_digest(rows).alias(DIGEST)).filter(is_valid())
    distinct = rows.withWatermark("received_at", "1 day").dropDuplicates(["received_at", DIGEST])

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        totals = materialize(scoring.country_totals(batch, ["country", "day"]))
        last = totals.agg(F.max("day")).first()[0]
        if last is None:
            return
        earlier = [i for i in st.committed_batches(spark, f"{out_dir}/totals") if i < batch_id]
        every = totals
        if earlier:
            before = spark.read.parquet(st.batch_path(f"{out_dir}/totals", earlier[-1]))
            every = before.unionByName(totals)
        if batch_id not in st.committed_batches(spark, f"{out_dir}/alerts"):
            alerts = band_changes(cumulative_scores(every, "day", "day"))
            if earlier:  # the state before this batch stands for the last day published
                alerts = alerts.where(F.col("day") > before.agg(F.max("day")).first()[0])
            st.write_batch(alerts, f"{out_dir}/alerts", batch_id)
        sums = [F.sum(c).cast("bigint").alias(c) for c in TOTAL_COLUMNS]
        st.write_batch(every.groupBy("country").agg(*sums).withColumn("day", F.lit(last)), f"{out_dir}/totals", batch_id)

    return _start(distinct, "append", checkpoint, publish, available_now)


def stream_feed_latency(stream: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Daily arrival figures (records, late, early-stamped, max lag), snapshot per batch."""
    lag = F.unix_micros("received_at") - F.unix_micros("reported_at")
    days = stream.select(
        F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(DAY_MICROS)).cast("int")).alias("day"),
        lag.alias("lag"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        st.write_batch(batch, out_dir, batch_id)

    return _start(feed_latency(days), "complete", checkpoint, publish, available_now)


HOURLY_SCHEMA = "windowStart timestamp, region string, rows bigint"


def stream_hourly_arrivals(stream: DataFrame, out_dir: str, late_dir: str, checkpoint: str,
                           lateness_hours: int = 24,
                           available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Records per (reporting hour, region); late records go to ``late_dir``.

    A record is late when it lands more than ``lateness_hours`` after it was
    reported; late records are appended to ``late_dir`` and not counted.
    Counts are kept for every hour and published as changes, so files may come
    in any order: a record that lands in time is counted whenever its file is
    read.  The state has one row per hour and region.  :func:`hourly_counts`
    reads the result.  Returns the (late rows, hourly counts) queries;
    checkpoints live below ``checkpoint``.
    """
    lag = F.unix_micros("received_at") - F.unix_micros("reported_at")
    is_late = lag > F.lit(lateness_hours * HOUR_SECONDS * 1_000_000)
    counted = (stream.filter(~is_late)
                     .groupBy(F.window("reported_at", "1 hour").alias("w"), label_or_unknown("region_txt").alias("region"))
                     .agg(F.count(F.lit(1)).alias("rows"), F.max("received_at").alias("latest"))
                     .select(F.col("w.start").alias("windowStart"), "region", "rows", "latest"))
    late = stream.filter(is_late)

    def publish(batch: DataFrame, batch_id: int) -> None:
        st.write_changes(batch, out_dir, batch_id, ["windowStart", "region"])

    late_query = _start(late, "append", checkpoint + "/late", late_dir, available_now)
    counts_query = _start(counted, "update", checkpoint + "/counts", publish, available_now)
    return late_query, counts_query


def hourly_counts(spark: SparkSession, out_dir: str, closed_after_hours: int | None = None) -> DataFrame:
    """Current count of every hour and region.

    With ``closed_after_hours``, only hours that ended at least so long before
    the latest arrival: on-time records can no longer be received for them.
    """
    counts = st.read_changes(spark, out_dir, ["windowStart", "region"], HOURLY_SCHEMA + ", latest timestamp")
    if closed_after_hours is not None:
        latest = counts.agg(F.max("latest")).first()[0]
        counts = counts.where(F.col("windowStart") + F.make_dt_interval(hours=F.lit(closed_after_hours + 1)) <= F.lit(latest))
    return counts.select("windowStart", "region", "rows")


def stream_upsert_incidents(stream: DataFrame, out_dir: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep the current version of every incident: the one received last.

    Distinct raw rows are folded per eventid in Spark state (latest version
    by ``received_at`` and a version count), so arrival order does not matter.
    Each batch writes the changed ids, which are merged into the keyed table.
    """
    rows = cleaned_rows(stream.withColumn(DIGEST, row_digest(stream)))
    canon = canonical_columns()
    derived = rows.select(
        "eventid", "received_at", canon["country"].alias("country"), canon["year"].alias("year"),
        canon["nkill"].alias("nkill"), canon["nwound"].alias("nwound"), DIGEST).dropDuplicates([DIGEST])
    folded = (derived.groupBy("eventid")
                     .agg(F.max("received_at").alias("receivedAt"),
                          F.max_by(F.struct("country", "year", "nkill", "nwound"), "received_at").alias("_v"),
                          F.count(F.lit(1)).alias("versions"))
                     .select("eventid", "receivedAt", "_v.country", "_v.year", "_v.nkill", "_v.nwound",
                             "versions"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        st.write_changes(batch, out_dir, batch_id, ["eventid"])

    return _start(folded, "update", checkpoint, publish, available_now)
