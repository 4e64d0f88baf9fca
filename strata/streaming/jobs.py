"""Continuous jobs over arriving response files (Structured Streaming).

Each job reads a folder of Parquet files with a declared schema, keeps its
progress in a checkpoint under the session's checkpoint folder, and writes
through ``foreachBatch``:

* ``land_crawls``: upsert the newest usable document per fqn into a current
  table; unusable responses go to a quarantine table keyed by crawl_id.
* ``upsert_users``: upsert the current version of every user id.
* ``hourly_crawl_counts``: responses and failures per service in hourly
  event-time windows, with a watermark bounding how late a response may land.

Every batch write is an idempotent merge ("newest wins" over the union of the
stored snapshot and the batch), so a batch replayed after a failure or a
restart changes nothing, and results do not depend on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sinks.current import read_current, upsert
from strata.session import checkpoint_path, layer_path, source_tag
from strata.sources.crawls import CRAWL_CTES_SQL as _C
from strata.sources.crawls import classify, vget
from strata.sources.pages import PAGE_CTES_SQL as _P
from strata.sources.pages import current_versions, entity_records
from strata.sources.tables import SCHEMAS

DOC_COLUMNS = ("fqn", "service", "crawl_id", "fetched_at", "name", "version", "column_count")
USER_COLUMNS = ("id", "displayName", "email", "deleted", "version", "updated_at", "last_seen_at")
COUNT_COLUMNS = ("window_start", "service", "responses", "failed")


def stream_id(*parts: str) -> str:
    """Short stable id naming a stream's tables and checkpoint.

    The checkpoint's id includes the output location, so progress recorded
    in the checkpoint always belongs to the table it names: pointing a job at
    another lakehouse starts a fresh stream rather than skipping files.
    """
    return source_tag(*parts)


def read_stream(spark: SparkSession, source_dir: str, table: str, glob: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of ``source_dir`` that ``glob`` matches, or those of one table.

    A name without wildcards is a table: one file or a folder of part files.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if any(c in glob for c in "*?[{"):
        return reader.option("pathGlobFilter", glob).parquet(source_dir)
    # As a pattern, the path may be a file as well as a folder.
    return reader.parquet(f"{source_dir.rstrip('/')}/{glob[:-1]}[{glob[-1]}]")


_SECONDS = {"day": 86_400, "hour": 3_600, "minute": 60, "second": 1}


def _microseconds(duration: str) -> int:
    """A duration such as ``12 days`` in microseconds; a day has 24 hours in every time zone."""
    count, unit = duration.split()
    return int(count) * _SECONDS[unit.rstrip("s")] * 1_000_000


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def land_crawls(
    spark: SparkSession,
    source_dir: str,
    glob: str = "*.parquet",
    current_root: str | None = None,
    quarantine_root: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Process every new crawl file; return the current-documents table."""
    current_root = current_root or layer_path(spark, "silver", "stream_current_documents_" + stream_id(source_dir, glob, *DOC_COLUMNS))
    sid = stream_id("land_crawls", source_dir, glob, current_root)
    quarantine_root = quarantine_root or layer_path(spark, "quarantine", f"stream_table_crawls_{sid}")
    checkpoint = checkpoint or checkpoint_path(spark, "streams", f"land_crawls_{sid}")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        s = batch.sparkSession
        c = classify(batch)
        ok = c.where(F.col("outcome") == "ok").select(
            "fqn",
            "service",
            "crawl_id",
            "fetched_at",
            vget("doc", "$.name", "string").alias("name"),
            vget("doc", "$.version", "double").alias("version"),
            F.size("columns").cast("int").alias("column_count"),
        )
        upsert(s, current_root, ok, ["fqn"], ["fetched_at", "crawl_id"])
        bad = c.where(F.col("outcome") != "ok").select(
            "crawl_id", "path", "service", "status", "fetched_at", F.col("outcome").alias("reason"), "error", "body"
        )
        upsert(s, quarantine_root, bad, ["crawl_id"], ["fetched_at"])

    _run(read_stream(spark, source_dir, "table_crawls", glob, max_files), handle, checkpoint)
    current = read_current(spark, current_root)
    if current is None:
        return spark.createDataFrame([], "fqn string, service string, crawl_id bigint, fetched_at timestamp, "
                                     "name string, version double, column_count int")
    return current.select(*DOC_COLUMNS)


def upsert_users(
    spark: SparkSession,
    source_dir: str,
    glob: str = "*.parquet",
    current_root: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Process every new users page file; return the current user table."""
    current_root = current_root or layer_path(spark, "silver", "stream_current_users_" + stream_id(source_dir, glob, *USER_COLUMNS))
    sid = stream_id("upsert_users", source_dir, glob, current_root)
    checkpoint = checkpoint or checkpoint_path(spark, "streams", f"upsert_users_{sid}")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        cur = current_versions(entity_records(batch.where(F.col("kind") == "users")))
        rows = cur.select(
            "id",
            "displayName",
            "email",
            "deleted",
            "version",
            "updated_at",
            "last_seen_at",
            F.col("fetched_at").alias("_fetched_at"),
            F.col("page_id").alias("_page_id"),
        )
        upsert(batch.sparkSession, current_root, rows, ["id"], ["updated_at", "version", "_fetched_at", "_page_id"], ("last_seen_at",))

    _run(read_stream(spark, source_dir, "entity_pages", glob, max_files), handle, checkpoint)
    current = read_current(spark, current_root)
    if current is None:
        return spark.createDataFrame([], "id string, displayName string, email string, deleted boolean, "
                                     "version double, updated_at timestamp, last_seen_at timestamp")
    return current.select(*USER_COLUMNS)


def hourly_crawl_counts(
    spark: SparkSession,
    source_dir: str,
    glob: str = "*.parquet",
    max_delay: str = "12 days",
    counts_root: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Responses and failures per service and UTC hour of fetch time.

    A response landing more than ``max_delay`` after its fetch is not
    counted.  The watermark on fetch time, with the same delay, bounds the
    state kept for de-duplication and open windows; reading files in landing
    order, it only ever drops responses the delay rule excludes anyway.
    Updated window counts are merged into the output table after each batch.
    """
    counts_root = counts_root or layer_path(
        spark, "gold", "stream_hourly_crawl_counts_" + stream_id(source_dir, glob, max_delay, *COUNT_COLUMNS)
    )
    sid = stream_id("hourly_crawl_counts", source_dir, glob, max_delay, counts_root)
    checkpoint = checkpoint or checkpoint_path(spark, "streams", f"hourly_crawl_counts_{sid}")

    stream = read_stream(spark, source_dir, "table_crawls", glob, max_files)
    on_time = stream.where(
        F.unix_micros("landed_at") - F.unix_micros("fetched_at") <= _microseconds(max_delay)
    )
    once = on_time.withWatermark("fetched_at", max_delay).dropDuplicatesWithinWatermark(["crawl_id"])
    c = classify(once)
    counts = c.groupBy(F.window("fetched_at", "1 hour").alias("w"), "service").agg(
        F.count("*").alias("responses"), F.count(F.when(F.col("outcome") != "ok", 1)).alias("failed")
    )

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = batch.select(
            F.col("w.start").alias("window_start"), "service", "responses", "failed", F.lit(epoch_id).alias("_epoch")
        )
        upsert(batch.sparkSession, counts_root, rows, ["window_start", "service"], ["_epoch"])

    _run(counts, handle, checkpoint, output_mode="update")
    current = read_current(spark, counts_root)
    if current is None:
        return spark.createDataFrame([], "window_start timestamp, service string, responses bigint, failed bigint")
    return current.select(*COUNT_COLUMNS)


# ---------------------------------------------------------------- jobs over a tables folder


def run_streaming_crawl_landing(spark: SparkSession, d: str) -> DataFrame:
    return land_crawls(spark, d, glob="table_crawls.parquet")


def run_streaming_user_upsert(spark: SparkSession, d: str) -> DataFrame:
    return upsert_users(spark, d, glob="entity_pages.parquet")


def run_hourly_crawl_counts_stream(spark: SparkSession, d: str) -> DataFrame:
    return hourly_crawl_counts(spark, d, glob="table_crawls.parquet")


# ---------------------------------------------------------------- check SQL
# DuckDB-dialect statements giving the final tables after all rows, whatever
# the batch boundaries; tests compare them with the streams.


STREAMING_CRAWL_LANDING_SQL = f"""WITH {_C}
SELECT fqn, service, crawl_id, fetched_at, doc_name AS name,
       TRY_CAST(json_extract_string(body, '$.version') AS DOUBLE) AS version, width AS column_count
FROM latest"""

STREAMING_USER_UPSERT_SQL = f"""WITH {_P}
SELECT id, displayName, email, deleted, version, make_timestamp(updated_ms * 1000) AS updated_at, last_seen_at
FROM cur WHERE kind = 'users'"""

HOURLY_CRAWL_COUNTS_SQL = f"""WITH {_C}
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start, service, count(*) AS responses,
       count(*) FILTER (WHERE outcome <> 'ok') AS failed
FROM cls WHERE epoch_us(landed_at) - epoch_us(fetched_at) <= CAST(12 * 86400 AS BIGINT) * 1000000
GROUP BY 1, 2"""
