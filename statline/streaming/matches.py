"""New pro matches from three arriving feeds: listing pages, report files and the texts of their pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions.json import latest_per_key
from statline.operators import events as ev
from statline.operators import loads
from statline.plans.pro import pro_batch
from statline.session import new_run_dir, stage, unstage
from statline.sources.files import check_files
from statline.sources.payloads import SCHEMAS, parse_payloads
from statline.streaming.jobs import file_stream, read_progress, run_available, write_progress

MATCH = "volley_station_match_id"
#: Reports are kept in so many folders by a hash of their link, so that a batch reads few of them.
REPORT_FOLDERS = 256
HEADERS = "season_id BIGINT, page BIGINT, fetched_at TIMESTAMP, payload_id BIGINT, doc STRUCT<meta: STRUCT<current_page: STRING, last_page: STRING>>, batch BIGINT"
ACCEPTED = "report_url STRING, folder BIGINT, batch BIGINT"
TEXTS = "report_url STRING, page_no BIGINT, page_text STRING, folder BIGINT, batch BIGINT"
_PROGRESS = "batch_id BIGINT, pending STRING"


def _folder(url: str) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(REPORT_FOLDERS))


def _keep_reports(rows: DataFrame, path: str, batch_id: int) -> None:
    (rows.withColumn("folder", _folder("report_url")).withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("folder", "batch").parquet(path))


def new_matches(spark: SparkSession, pages: DataFrame, files: DataFrame, texts: DataFrame, root: str) -> None:
    """Load every match once, with no time limit, whichever of its event and its report lands first.

    Events that aren't loaded wait in a pending table with the reason why.  A
    batch tries those of seasons with a new page, and those whose report has
    just landed; events of loaded matches are not read again.  Reports are
    checked as they land and kept in folders by their link, so that a batch
    reads the few it needs.

    Writes ``<root>/matches`` and ``<root>/boxscores``.  A batch that is run
    again after a crash overwrites what it kept and appends nothing twice.
    """

    def part(source: DataFrame, kind: str) -> DataFrame:
        return source.withColumn("kind", F.lit(kind))

    columns = {name: field.dataType for source in (pages, files, texts) for name, field in zip(source.columns, source.schema)} | {"kind": "string"}

    def widened(source: DataFrame) -> DataFrame:
        return source.select(*[F.col(c) if c in source.columns else F.lit(None).cast(kind).alias(c) for c, kind in columns.items()])

    feed = widened(part(pages, "page")).union(widened(part(files, "file"))).union(widened(part(texts, "text")))

    def process(batch: DataFrame, batch_id: int) -> None:
        progress = read_progress(spark, root)
        if progress and progress["batch_id"] >= batch_id:
            return
        batch = stage(spark, batch, "match-batch")
        new_pages = parse_payloads(batch.where("kind = 'page'"), SCHEMAS["event_pages"]).where("valid")
        new_pages.select("season_id", "page", "fetched_at", "payload_id", F.struct("doc.meta").alias("doc")).write.mode("overwrite").parquet(
            f"{root}/page_headers/batch={batch_id}")
        new_files = batch.where("kind = 'file'").select("report_url", "content", "declared_length")
        _keep_reports(check_files(new_files).where("accepted").select("report_url"), f"{root}/accepted_reports", batch_id)
        _keep_reports(batch.where("kind = 'text'").select("report_url", "page_no", "page_text"), f"{root}/report_texts", batch_id)

        # Of each page only the latest response counts, and only pages that a reader of the listing would reach.
        headers = spark.read.schema(HEADERS).parquet(f"{root}/page_headers")
        current = latest_per_key(headers, ["season_id", "page"], ["fetched_at", "payload_id"], ["payload_id"]).select("payload_id")
        reached = ev.pages_read(headers).select("payload_id")
        waiting = ev.page_events(new_pages, "payload_id").withColumn("reject_reason", F.lit(None).cast("string"))
        if progress:
            waiting = waiting.union(spark.read.schema(waiting.schema).parquet(progress["pending"]))
        waiting = stage(spark, waiting.join(current, "payload_id", "left_semi").select(*waiting.columns), "match-events")
        stored = loads.read_existing(spark, f"{root}/matches")
        loaded = stored.select(MATCH) if stored is not None else None
        eligible = stage(spark, ev.eligible_events(waiting.join(reached, "payload_id", "left_semi"), loaded), "match-eligible")

        landed = batch.where("report_url is not null").select("report_url")
        seasons = new_pages.select("season_id").distinct()
        due_links = landed.union(eligible.join(seasons, "season_id", "left_semi").select("report")).distinct()
        due = stage(spark, eligible.join(due_links.withColumnRenamed("report_url", "report"), "report", "left_semi").select(*ev.EVENT_COLUMNS), "match-due")
        folders = [row[0] for row in due.select(_folder("report")).distinct().collect()]
        accepted = spark.read.schema(ACCEPTED).parquet(f"{root}/accepted_reports").where(F.col("folder").isin(folders))
        report_pages = spark.read.schema(TEXTS).parquet(f"{root}/report_texts").where(F.col("folder").isin(folders)).join(accepted, "report_url", "left_semi")
        found = pro_batch(due, report_pages.select("report_url", "page_no", "page_text").distinct(), materialize=lambda df: stage(spark, df, "match-reports"))
        for rows, name in ((found.boxscores, "boxscores"), (found.matches, "matches")):
            spark.createDataFrame([], rows.schema).write.mode("ignore").parquet(f"{root}/{name}")
        loads.append_parent_child(spark, found.matches, found.boxscores, f"{root}/matches", f"{root}/boxscores", MATCH)

        reasons = found.routes.select("event_id", F.col("reject_reason").alias("new_reason"))
        left = ev.unloaded_events(waiting, spark.read.parquet(f"{root}/matches")).join(reasons, "event_id", "left")
        pending = f"{root}/pending/batch={batch_id}"
        left.withColumn("reject_reason", F.coalesce("new_reason", "reject_reason")).select(*waiting.columns).write.mode("overwrite").parquet(pending)
        write_progress(spark, root, {"batch_id": batch_id, "pending": pending}, _PROGRESS)
        for staged in (batch, waiting, eligible, due):
            unstage(spark, staged)

    run_available(feed.writeStream.foreachBatch(process), f"{root}/_checkpoint")


def pending_events(spark: SparkSession, root: str) -> DataFrame:
    """Completed events that aren't loaded, with the reason if their report was tried."""
    return spark.read.parquet(read_progress(spark, root)["pending"])


def stream_new_matches(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Player rows of all matches that the stream has loaded."""
    root = root or new_run_dir(spark, "match-stream")
    new_matches(spark, *(file_stream(spark, base_dir, table) for table in ("event_pages", "report_files", "report_pages")), root)
    return spark.read.option("mergeSchema", "true").parquet(f"{root}/boxscores")
