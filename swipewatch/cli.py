"""Command-line interface. Cluster settings come from `spark-submit` or `spark-defaults.conf`, as for any job."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import astuple, fields
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from swipewatch.jobs.backfill import backfill, detect_from_lines
from swipewatch.jobs.reconciliation import reconcile
from swipewatch.jobs.skew import UnknownTopicError, report_skew
from swipewatch.plans import get_job_catalogue
from swipewatch.settings import Limits, Thresholds, Topics
from swipewatch.sources.folders import materialize
from swipewatch.sources.json_lines import HiddenFileError, read_lines
from swipewatch.sources.kafka import Broker
from swipewatch.sources.outputs import SnapshotTable, replace_tables
from swipewatch.sources.tables import SCHEMAS, stream_folder
from swipewatch.streaming.consumer import IDLE_SECONDS, LiveConsumer
from swipewatch.streaming.detector import Mode, Outputs, Timing
from swipewatch.streaming.health import MonitoredDetector
from swipewatch.streaming.job import TRIGGER_SECONDS
from swipewatch.streaming.live_rules import ConfiguredDetector

MAX_BATCH_MESSAGES = 5_000_000
MAX_BATCH_BYTES = 1 << 30

_MAX_DISPLAY_ROWS = 1000

Settings = TypeVar("Settings", Limits, Thresholds, Topics)


def _option_name(settings_cls: type, field_name: str) -> str:
    return f"{field_name}_topic" if settings_cls is Topics else field_name


def _build_settings_parser(*settings_classes: type) -> ArgumentParser:
    """Build a parent parser with one option per non-boolean field of the given settings classes."""
    parser = ArgumentParser(add_help=False)
    for settings_cls in settings_classes:
        group = parser.add_argument_group(settings_cls.__name__.lower())
        for field in (
            field for field in fields(settings_cls) if field.type is not bool
        ):
            flag = _option_name(settings_cls, field.name).replace("_", "-")
            arg_type = str if field.type is str else int
            group.add_argument(
                f"--{flag}",
                type=arg_type,
                default=field.default,
                metavar="X",
                help="default: %(default)s",
            )
    return parser


def _settings_from_args(settings_cls: type[Settings], args: Namespace) -> Settings:
    option_names = {
        field.name: _option_name(settings_cls, field.name)
        for field in fields(settings_cls)
    }
    return settings_cls(
        **{
            field: getattr(args, option)
            for field, option in option_names.items()
            if option in args
        }
    )


def _create_broker(bootstrap_servers: str, args: Namespace) -> Broker:
    return Broker(bootstrap_servers, dict(args.kafka_option))


def _read_folder(spark: SparkSession, table: str, *paths: str) -> DataFrame:
    return (
        spark.read.schema(SCHEMAS[table])
        .option("recursiveFileLookup", True)
        .parquet(*paths)
    )


def _read_raw_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.brokers:
        return _create_broker(args.brokers, args).read(spark, [args.raw_topic])
    return _read_folder(spark, "raw_messages", args.folder)


def _read_topic_partitions(
    spark: SparkSession, args: Namespace, topics: Sequence[str]
) -> DataFrame:
    if args.brokers and not args.partitions:
        return _create_broker(args.brokers, args).partitions(spark, topics)
    return _read_folder(spark, "topic_partitions", *args.partitions)


def _read_stream(
    spark: SparkSession, args: Namespace, table: str, topics: Sequence[str]
) -> DataFrame:
    if args.brokers:
        return _create_broker(args.brokers, args).stream(
            spark, topics, args.max_batch or MAX_BATCH_MESSAGES
        )
    return stream_folder(
        spark,
        args.folder,
        SCHEMAS[table],
        maxBytesPerTrigger=args.max_batch or MAX_BATCH_BYTES,
    )


def _detect(spark: SparkSession, args: Namespace) -> None:
    """Stream raw messages and write processed events, rejects and alerts."""
    detector_cls = MonitoredDetector
    kwargs = {"mode": Mode(args.mode), "timing": Timing(args.timing)}
    if args.publish_to:
        kwargs["outputs"] = Outputs.topics(
            _create_broker(args.publish_to, args), _settings_from_args(Topics, args)
        )
    if args.rules:
        detector_cls = ConfiguredDetector
        kwargs["read_settings"] = lambda: spark.read.schema(
            SCHEMAS["rule_settings"]
        ).parquet(args.rules)
    detector = detector_cls(
        spark,
        args.output,
        args.checkpoint,
        _settings_from_args(Limits, args),
        _settings_from_args(Thresholds, args),
        **kwargs,
    )
    query = detector.start(
        _read_stream(spark, args, "raw_messages", [args.raw_topic]),
        args.trigger_seconds,
    )
    detector.watch(query, args.health_seconds)
    if detector.mode is Mode.BOUNDED:
        detector.finish()


def _status(spark: SparkSession, args: Namespace) -> None:
    """Show a detector's counters and latest health metrics, whether it is running, stopped or not yet started."""
    detector = MonitoredDetector(spark, args.output, args.checkpoint)
    detector.counters(with_alerts=True).show()
    if health_batches := detector.health.batches():
        detector.health.read(health_batches[-1:]).drop("batch").orderBy(
            "partition_id"
        ).show(_MAX_DISPLAY_ROWS, truncate=False)
    for path in detector.leftovers():
        print(f"expired state, safe to delete: {path}")


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the detector's three outputs from archived messages in one batch."""
    backfill(
        _read_raw_messages(spark, args),
        args.output,
        _settings_from_args(Limits, args),
        _settings_from_args(Thresholds, args),
    )


def _detect_files(spark: SparkSession, args: Namespace) -> None:
    """Run the detector over a folder of JSON Lines files."""
    lines_df = read_lines(spark, args.folder)
    outcomes_df = detect_from_lines(
        lines_df,
        args.output,
        _settings_from_args(Limits, args),
        _settings_from_args(Thresholds, args),
    )
    SnapshotTable(spark, f"{args.output}/outcomes").replace(outcomes_df).groupBy(
        "outcome"
    ).count().show()


def _consume(spark: SparkSession, args: Namespace) -> None:
    """Consume the alert and reject topics until they are idle, update the alert table, and print a summary."""
    options = {
        "topics": _settings_from_args(Topics, args),
        "idle_seconds": args.idle_seconds,
    }
    consumer = LiveConsumer(spark, args.output, args.checkpoint, **options)
    messages_df = _read_stream(
        spark, args, "output_messages", [args.alerts_topic, args.rejects_topic]
    )
    if args.forever:
        consumer.start(messages_df, args.trigger_seconds).awaitTermination()
        return
    reports = replace_tables(
        args.output,
        **consumer.run(messages_df, None if args.once else args.trigger_seconds),
    )
    for report_df in reports.values():
        report_df.orderBy(*report_df.columns).show(_MAX_DISPLAY_ROWS, truncate=False)


def _skew(spark: SparkSession, args: Namespace) -> None:
    """Report how a topic's messages and keys are distributed across its partitions."""
    reports = report_skew(
        _read_raw_messages(spark, args),
        _read_topic_partitions(spark, args, [args.raw_topic]),
        args.output,
        args.raw_topic,
    )
    reports["partitions"].orderBy("partition_id").show(_MAX_DISPLAY_ROWS)
    reports["totals"].show()


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile a run's three outputs against its input; exit with an error on a mismatch."""
    topics = _settings_from_args(Topics, args)
    if args.outputs_folder:
        outputs_df = _read_folder(spark, "output_messages", *args.outputs_folder)
    elif args.brokers:
        outputs_df = _create_broker(args.brokers, args).read(
            spark, [topics.processed, topics.rejects, topics.alerts]
        )
        outputs_df = materialize(outputs_df, "outputs")
    else:
        raise SystemExit("--folder needs --outputs-folder")
    partitions_df = _read_topic_partitions(spark, args, astuple(topics))
    settings = (
        _settings_from_args(Limits, args),
        _settings_from_args(Thresholds, args),
    )
    reports = reconcile(
        _read_raw_messages(spark, args),
        outputs_df,
        args.output,
        partitions_df,
        *settings,
        topics,
    )
    reports["partitions"].orderBy("topic", "partition_id").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    reports["verdict"].show()
    if not reports["verdict"].first().reconciles:
        raise SystemExit(f"the run does not reconcile; see {args.output}/findings")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a detector's or consumer's tables to speed up reads."""
    outputs = Outputs.tables(spark, args.output)
    configured_detector = ConfiguredDetector(spark, args.output)
    candidates = (
        outputs.processed,
        outputs.alerts,
        configured_detector.alerts,
        LiveConsumer(spark, args.output).alerts,
    )
    if not (tables := [table for table in candidates if table.exists()]):
        raise SystemExit(f"{args.output} holds no table of a detector or a consumer")
    for table in tables:
        table.compact()


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in job over a folder of tables and write its output to the `result` table."""
    job = get_job_catalogue()[args.name]
    job_kwargs = {
        "output": args.output,
        "limits": _settings_from_args(Limits, args),
        "thresholds": _settings_from_args(Thresholds, args),
    }
    accepted_params = inspect.signature(job).parameters
    for name, settings_cls in {"limits": Limits, "thresholds": Thresholds}.items():
        if name not in accepted_params and job_kwargs[name] != settings_cls():
            raise SystemExit(f"{args.name} has no {name} to set")
    result_df = job(
        spark,
        args.tables,
        **{
            name: value for name, value in job_kwargs.items() if name in accepted_params
        },
    )
    SnapshotTable(spark, f"{args.output}/result").replace(result_df).show()


def _build_parser() -> ArgumentParser:
    source_options = ArgumentParser(add_help=False)
    source_group = source_options.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--brokers", help="Kafka bootstrap servers to read from")
    source_group.add_argument("--folder", help="a folder of Parquet files to read from")
    source_options.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option of Spark's Kafka connector, such as kafka.group.id; may be repeated",
    )
    stream_options = ArgumentParser(add_help=False)
    stream_options.add_argument(
        "--checkpoint",
        help="the folder of position and state; default: below the output",
    )
    stream_options.add_argument(
        "--trigger-seconds",
        type=int,
        default=TRIGGER_SECONDS,
        help="default: %(default)s",
    )
    stream_options.add_argument(
        "--max-batch",
        type=int,
        help=f"the size of a micro-batch; default: {MAX_BATCH_MESSAGES} messages or {MAX_BATCH_BYTES} bytes of files",
    )
    partition_options = ArgumentParser(add_help=False)
    partition_options.add_argument(
        "--partitions",
        nargs=1,
        default=[],
        help="a table of partitions; default: ask the brokers",
    )
    rule_options = _build_settings_parser(Limits, Thresholds)
    topic_options = _build_settings_parser(Topics)

    parser = ArgumentParser(
        prog="swipewatch", description="Find suspicious card activity with Spark."
    )
    subparsers = parser.add_subparsers(required=True, dest="command")
    subparsers.add_parser(
        "list", help="List the ready-made jobs that `report` can run."
    )

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--output", required=True, help="the folder of the output tables"
        )
        subparser.set_defaults(run=handler)
        return subparser

    detect_parser = add_command(
        "detect", _detect, source_options, stream_options, rule_options, topic_options
    )
    detect_parser.add_argument(
        "--mode", choices=[mode.value for mode in Mode], default=Mode.CONTINUOUS.value
    )
    detect_parser.add_argument(
        "--timing",
        choices=[policy.value for policy in Timing],
        default=Timing.EAGER.value,
    )
    detect_parser.add_argument(
        "--health-seconds",
        type=int,
        default=300,
        help="between samples; default: %(default)s",
    )
    variant_group = detect_parser.add_mutually_exclusive_group()
    variant_group.add_argument(
        "--publish-to",
        help="Kafka bootstrap servers; the three outputs then go to topics",
    )
    variant_group.add_argument(
        "--rules",
        help="a Parquet table of rule settings, read anew for every micro-batch",
    )
    add_command("status", _status).add_argument(
        "--checkpoint", help="the detector's, if it is not below the output"
    )
    add_command("backfill", _backfill, source_options, rule_options, topic_options)
    add_command("detect-files", _detect_files, rule_options).add_argument(
        "--folder", required=True, help="the folder of files"
    )
    consume_parser = add_command(
        "consume", _consume, source_options, stream_options, topic_options
    )
    consume_parser.add_argument(
        "--idle-seconds", type=int, default=IDLE_SECONDS, help="default: %(default)s"
    )
    termination_group = consume_parser.add_mutually_exclusive_group()
    termination_group.add_argument(
        "--once", action="store_true", help="exit after the messages that are there now"
    )
    termination_group.add_argument(
        "--forever", action="store_true", help="do not exit when the topics are idle"
    )
    add_command("skew", _skew, source_options, partition_options, topic_options)
    reconcile_parser = add_command(
        "reconcile",
        _reconcile,
        source_options,
        partition_options,
        rule_options,
        topic_options,
    )
    reconcile_parser.add_argument(
        "--outputs-folder",
        nargs="+",
        help="Parquet logs of the output topics; default: the brokers",
    )
    add_command("compact", _compact)
    report_parser = add_command("report", _report, rule_options)
    report_parser.add_argument(
        "name",
        choices=get_job_catalogue(),
        metavar="name",
        help="one of the names that `list` prints",
    )
    report_parser.add_argument(
        "--tables", required=True, help="the folder of input tables"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in get_job_catalogue().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        args.run(
            SparkSession.builder.appName(f"swipewatch {args.command}").getOrCreate(),
            args,
        )
    except (UnknownTopicError, HiddenFileError) as error:
        raise SystemExit(str(error)) from error
