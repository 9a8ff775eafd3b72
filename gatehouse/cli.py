"""Ingest, store and analyse login attempts."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gatehouse import files
from gatehouse.catalog import discover_jobs
from gatehouse.models.takeover import TakeoverScores
from gatehouse.operators.pages import PAGE_SIZE
from gatehouse.plans.archive import merge_export
from gatehouse.plans.delivery import publish_log
from gatehouse.plans.login_table import backfill
from gatehouse.plans.paging import write_pages
from gatehouse.plans.records import load_csv_records
from gatehouse.schemas import FETCHED_PAGE_SCHEMA, LOG_RECORD_SCHEMA
from gatehouse.session import build_session
from gatehouse.sinks.batch_folder import is_batch
from gatehouse.sinks.cassandra import LOG_SPAN, CassandraLoginTable
from gatehouse.sinks.login_targets import (
    LoginTargets,
    PartitionedLoginTable,
    login_table,
)
from gatehouse.sources.csv_export import read_csv_lines
from gatehouse.sources.file_streams import OrderedFiles
from gatehouse.sources.topics import LOGIN_TOPIC, FileTopic, KafkaTopic, Topic
from gatehouse.streaming import (
    accounts,
    address_alerts,
    copies,
    counters,
    ingest,
    producers,
)
from gatehouse.streaming.catch_up import IncrementalLoader
from gatehouse.streaming.drift import FeatureDriftJob
from gatehouse.streaming.enrichment import ContextCheckJob, CategoryEncodingJob
from gatehouse.streaming.erasure import AccountStores
from gatehouse.streaming.export_chain import load_export
from gatehouse.streaming.job import StreamJob
from gatehouse.streaming.outcomes import OutcomeReports
from gatehouse.streaming.repair import repair_quarantine
from gatehouse.streaming.runner import AVAILABLE_NOW, Trigger, every

MONITORS = {
    "mirror": copies.TopicMirrorJob,
    "first-copies": copies.DeduplicationJob,
    "hourly-counts": counters.HourlyCountJob,
    "busiest-addresses": counters.HeavyHitterAddressJob,
    "failure-alerts": address_alerts.FailureAlertJob,
    "probing-alerts": address_alerts.ProbingAlertJob,
    "sessions": accounts.SessionizationJob,
    "streak-alerts": accounts.StreakAlertJob,
    "last-logins": accounts.LatestLoginJob,
}


def _build_topic(spark: SparkSession, args: Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(
            spark,
            args.kafka,
            args.topic_name,
            args.batch_limit,
            n_partitions=args.partitions,
        )
    return FileTopic(
        spark, args.topic_dir, args.topic_name, args.batch_limit, args.partitions
    )


def _build_trigger(args: Namespace) -> Trigger:
    return every(args.every) if args.every else AVAILABLE_NOW


def _build_targets(spark: SparkSession, args: Namespace) -> LoginTargets:
    table = None
    if args.cassandra:
        table = CassandraLoginTable(spark, *args.cassandra, args.write_time_base)
    elif args.mixed_partitions:
        table = PartitionedLoginTable.at(spark, f"{args.target}/logins")
    return LoginTargets.under(spark, args.target, table)


def _backfill_targets(spark: SparkSession, path: str, targets: LoginTargets) -> None:
    table = login_table(spark, path)
    is_keyed_table = any(map(is_batch, files.list_names(spark, path)))
    logins = table.read() if is_keyed_table else spark.read.parquet(path)
    if logins.isEmpty():
        raise ValueError(f"{path} has no rows to adopt")
    if is_keyed_table:
        table.create()
    targets.adopt(logins)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Upsert the topic's messages into the keyed table and quarantine invalid records."""
    targets = _build_targets(spark, args)
    if args.adopt:
        _backfill_targets(spark, args.adopt, targets)
    reports = OutcomeReports(spark, f"{args.target}/reports")
    messages = _build_topic(spark, args).stream()
    query = ingest.start_ingest(
        messages, targets, args.progress, _build_trigger(args), reports.record
    )
    query.awaitTermination()


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Load the topic's backlog into the keyed table, update the daily ledger, and stop."""
    loader = IncrementalLoader(spark, args.target, _build_targets(spark, args))
    ledger = loader.run(_build_topic(spark, args).stream())
    ledger.orderBy("sent_date", ascending=False).show()


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Append every cleaned message to a folder of JSON files."""
    messages = _build_topic(spark, args).stream()
    query = ingest.start_json_archive(
        messages, args.target, args.progress, _build_trigger(args)
    )
    query.awaitTermination()


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    topic = _build_topic(job.spark, args)
    messages = (
        topic.in_order() if isinstance(job, accounts.StreakAlertJob) else topic.stream()
    )
    job.start(messages, _build_trigger(args)).awaitTermination()


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Run one of the streaming aggregation or alerting jobs on the topic."""
    _run_streaming_job(MONITORS[args.monitor](spark, args.target), args)


def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Enrich the topic's messages using saved dictionaries, a model, a baseline or a table."""
    if args.dictionaries:
        job = CategoryEncodingJob(spark, args.target, args.dictionaries)
    elif args.model:
        job = TakeoverScores(spark, args.target, args.model)
    elif args.baseline:
        job = FeatureDriftJob(spark, args.target, args.baseline)
    else:
        job = ContextCheckJob(
            spark, args.target, LoginTargets.under(spark, args.table).table.read()
        )
    _run_streaming_job(job, args)


def _publish_pages(spark: SparkSession, args: Namespace) -> None:
    """Publish records from a Parquet table of fetched pages."""
    pages = OrderedFiles(
        spark, args.source, FETCHED_PAGE_SCHEMA, "page_no", args.batch_limit
    )
    query = producers.start_page_producer(
        pages, _build_topic(spark, args), args.progress, _build_trigger(args)
    )
    query.awaitTermination()


def _publish_csv(spark: SparkSession, args: Namespace) -> None:
    """Publish records from CSV files as they land in a folder."""
    topic = _build_topic(spark, args)
    limit = args.batch_limit or producers.CSV_FILES_PER_BATCH
    query = producers.start_csv_producer(
        spark,
        args.source,
        topic,
        args.quarantine,
        args.progress,
        limit,
        _build_trigger(args),
    )
    query.awaitTermination()


def _publish_log(spark: SparkSession, args: Namespace) -> None:
    """Publish the rows of an archived log, preserving per-key ordering."""
    publish_log(
        spark.read.schema(LOG_RECORD_SCHEMA).parquet(args.source),
        _build_topic(spark, args),
    )


def _paginate_csv(spark: SparkSession, args: Namespace) -> None:
    """Split the records in a folder of CSV files into JSON pages."""
    records = load_csv_records(read_csv_lines(spark, args.source), f"{args.target}/csv")
    write_pages(records, f"{args.target}/pages", args.page_size)


def _merge_export(spark: SparkSession, args: Namespace) -> None:
    """Merge a CSV export and its label corrections with the archived log, writing a new log."""
    log = spark.read.schema(LOG_RECORD_SCHEMA).parquet(args.log)
    merged = merge_export(log, read_csv_lines(spark, args.source), args.target)
    merged.groupBy("change_type").count().show()


def _load_export(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of CSV files into a new keyed table via pages and a topic."""
    load_export(read_csv_lines(spark, args.source), args.target, args.page_size)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the keyed table from the archived log without overwriting ingested messages."""
    log = spark.read.schema(LOG_RECORD_SCHEMA).parquet(args.source)
    backfill(log, _build_targets(spark, args))


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Repair a stopped ingest job's quarantined records and store those that become valid."""
    report = repair_quarantine(_build_targets(spark, args))
    report.groupBy("first_reason", "remaining_reason").count().show()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a stopped ingest job's batches and print the superseded folders."""
    targets = _build_targets(spark, args)
    targets.create()
    for table in (
        [targets.quarantine] if args.cassandra else [targets.table, targets.quarantine]
    ):
        table.compact()
        for path in table.folder.superseded():
            print(path)


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the accounts in a table of erasure requests, failing if any file still has them."""
    stores = AccountStores(spark, _build_targets(spark, args), args.history)
    stores.erase(spark.read.parquet(args.source))
    stores.verify()


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a job on a folder of tables, and write its rows to TARGET/result."""
    job = discover_jobs()[args.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result = job(
        spark,
        args.source,
        **({"output_dir": args.target} if accepts_output_dir else {}),
    )
    result.write.parquet(f"{args.target}/result")


def _get_docstring_summary(function) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_shared_options() -> dict[str, ArgumentParser]:
    names = ("source", "target", "progress", "trigger", "pages", "topic", "table")
    shared = {name: ArgumentParser(add_help=False) for name in names}
    shared["source"].add_argument("--source", required=True, help="path to read")
    shared["target"].add_argument("--target", required=True, help="folder to write to")
    shared["progress"].add_argument(
        "--progress", required=True, help="durable folder for restarts"
    )
    shared["trigger"].add_argument(
        "--every",
        help='keep running, with a batch every e.g. "10 seconds"; else stop when done',
    )
    shared["pages"].add_argument("--page-size", type=int, default=PAGE_SIZE)
    topic_group = shared["topic"].add_mutually_exclusive_group(required=True)
    topic_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    topic_group.add_argument(
        "--topic-dir", help="folder of Parquet files that stands in for Kafka"
    )
    shared["topic"].add_argument("--topic-name", default=LOGIN_TOPIC)
    shared["topic"].add_argument(
        "--partitions",
        type=int,
        default=1,
        help="partitions to publish over, by table key",
    )
    shared["topic"].add_argument(
        "--batch-limit",
        type=int,
        help="most files, or Kafka messages, to read in one batch",
    )
    table_group = shared["table"].add_mutually_exclusive_group()
    table_group.add_argument(
        "--cassandra", nargs=3, metavar=("CATALOG", "KEYSPACE", "TABLE")
    )
    table_group.add_argument(
        "--mixed-partitions",
        action="store_true",
        help="a key's messages may be in any partition",
    )
    shared["table"].add_argument(
        "--write-time-base", type=int, default=LOG_SPAN, help="see the README"
    )
    return shared


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gatehouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    shared = _build_shared_options()

    def add_command(name: str, action, *options: str) -> ArgumentParser:
        parents = [shared[option] for option in options]
        summary = _get_docstring_summary(action)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        return subparser

    ingest_parser = add_command(
        "ingest", _ingest, "topic", "target", "table", "progress", "trigger"
    )
    ingest_parser.add_argument(
        "--adopt", metavar="PATH", help="a login table to start from"
    )
    add_command("catch-up", _catch_up, "topic", "target", "table")
    add_command("archive", _archive, "topic", "target", "progress", "trigger")
    add_command("watch", _monitor, "topic", "target", "trigger").add_argument(
        "monitor", choices=MONITORS
    )
    enrich_parser = add_command("enrich", _enrich, "topic", "target", "trigger")
    artifact_group = enrich_parser.add_mutually_exclusive_group(required=True)
    artifact_group.add_argument(
        "--dictionaries", metavar="PATH", help="saved by category_index_fit"
    )
    artifact_group.add_argument(
        "--model", metavar="PATH", help="saved by stream_takeover_scoring"
    )
    artifact_group.add_argument(
        "--baseline", metavar="PATH", help="saved by stream_feature_drift"
    )
    artifact_group.add_argument(
        "--table", metavar="PATH", help="the target of an ingest job"
    )
    add_command(
        "publish-pages", _publish_pages, "source", "topic", "progress", "trigger"
    )
    publish_csv_parser = add_command(
        "publish-csv", _publish_csv, "source", "topic", "progress", "trigger"
    )
    publish_csv_parser.add_argument(
        "--quarantine", required=True, help="folder for broken lines"
    )
    add_command("publish-log", _publish_log, "source", "topic")
    add_command("pack-pages", _paginate_csv, "source", "target", "pages")
    add_command("load-export", _load_export, "source", "target", "pages")
    merge_parser = add_command("merge-export", _merge_export, "source", "target")
    merge_parser.add_argument(
        "--log", required=True, help="the archived log, which is left as it is"
    )
    add_command("backfill", _backfill, "source", "target", "table")
    add_command("repair", _repair, "target", "table")
    add_command("compact", _compact, "target", "table")
    erase_parser = add_command("erase", _erase, "source", "target", "table")
    erase_parser.add_argument(
        "--history", required=True, help="the target of login_history_by_day"
    )
    add_command("run", _run, "source", "target").add_argument(
        "job", choices=discover_jobs(), metavar="JOB"
    )
    subparsers.add_parser("list", help="List the jobs that 'run' takes.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name}: {_get_docstring_summary(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gatehouse").setLevel(logging.INFO)
    args.action(spark or build_session(f"gatehouse {args.command}"), args)
