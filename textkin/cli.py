"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from textkin.jobs import dashboard, evaluation, folder_runs, ingestion, store_run
from textkin.operators import exact, matching, uploads
from textkin.operators.sets import as_documents
from textkin.session import build_session
from textkin.settings import ALPHABETS, HASH_FAMILIES, MatchSettings, WordSetSettings
from textkin.sources import folder, pair_csv, report, tables
from textkin.sources.outbox import Outbox
from textkin.sources.pair_index import PairIndex
from textkin.sources.store import DocumentStore
from textkin.sources.topics import open_topic
from textkin.storage import write_table
from textkin.streaming import batch_pairs, corpus_pairs, intake, shared_store

Arguments = argparse.Namespace


def _create_alerts_job(
    spark: SparkSession, args: Arguments
) -> corpus_pairs.DuplicateAlerter:
    index = PairIndex(spark, args.index or f"{args.output}/index", args.match)
    index.follow(DocumentStore(spark, args.store))
    return corpus_pairs.DuplicateAlerter(spark, args.output, index.index(), args.match)


# Factories for consumers of a message topic, keyed by job name.
_TOPIC_JOBS = {
    "batch-pairs": lambda spark, args: batch_pairs.LatestResultsPublisher(
        spark, args.output, args.words
    ),
    "corpus-pairs": lambda spark, args: corpus_pairs.PairPublisher(
        spark, args.output, args.match
    ),
    "changes": lambda spark, args: corpus_pairs.ChangeFeed(
        spark, args.output, args.match
    ),
    "alerts": _create_alerts_job,
    "store": lambda spark, args: intake.CorpusUpdater(spark, args.output),
    "record": lambda spark, args: intake.DocumentRecorder(spark, args.output),
    "intake": lambda spark, args: intake.IntakeMonitor(spark, args.output),
    "bursts": lambda spark, args: intake.BurstMonitor(spark, args.output),
}

# Factories for consumers of the combined stream of files, uploads and topic deliveries.
_SHARED_JOBS = {
    "shared-store": lambda spark, args: shared_store.SharedStoreWriter(
        spark, args.output
    ),
    "dashboard": lambda spark, args: shared_store.StoreDashboard(
        spark, args.output, args.match
    ),
}


def _print_counts(df: DataFrame, column: str) -> None:
    df.groupBy(column).count().orderBy(column).show(truncate=False)


def _print_report(spark: SparkSession, output_dir: str) -> None:
    for row in report.read_report(spark, f"{output_dir}/{report.REPORT_FILE}").take(4):
        print(row.line)


def _load_corpus(spark: SparkSession, path: str, limit: int | None = None) -> DataFrame:
    """Load ``filename, text`` from a store, falling back to the folder's first ``limit`` text files."""
    store = DocumentStore(spark, path)
    if store.exists():
        return store.current()
    return folder.load_texts(folder.read_folder(spark, path, limit))


def _run(spark: SparkSession, args: Arguments) -> None:
    """Find near-duplicates among a folder's text files."""
    folder_runs.find_near_duplicates(
        spark, args.input, args.output, args.match, args.limit, args.evaluate
    )
    _print_report(spark, args.output)


def _match(spark: SparkSession, args: Arguments) -> None:
    """Find near-duplicates in a store, computing signatures only for unindexed documents."""
    index = PairIndex(spark, args.index, args.match)
    store_run.publish_matches(DocumentStore(spark, args.store), index, args.output)
    index.tidy()
    _print_report(spark, args.output)


def _table(spark: SparkSession, args: Arguments) -> None:
    """Find near-duplicates in a Parquet table and write the pairs to Parquet."""
    documents = as_documents(
        spark.read.parquet(args.input), args.id_column, args.text_column
    )
    find_pairs = exact.exact_pairs if args.exact else matching.near_duplicates
    pairs = write_table(find_pairs(documents, args.match), f"{args.output}/pairs")
    print(f"Pairs: {pairs.count()}")


def _lines(spark: SparkSession, args: Arguments) -> None:
    """Find lines with similar word sets among a folder's text files."""
    pairs = folder_runs.find_similar_lines(
        spark, args.input, args.output, args.words, args.limit
    )
    print(f"Pairs of lines: {pairs.count()}")


def _evaluate(spark: SparkSession, args: Arguments) -> None:
    """Compare brute-force search with LSH banding on a store or a folder's text files."""
    documents = as_documents(_load_corpus(spark, args.input, args.limit), "filename")
    evaluation.evaluate(documents, args.output, args.match, args.limit).show()


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Write the dashboard tables from a pairs table and either a store or a folder of text files."""
    corpus = _load_corpus(spark, args.input)
    pairs = pair_csv.open_pairs(spark, args.pairs)
    dashboard.refresh(pairs, corpus, args.output, args.threshold, args.scope).show()


def _export(spark: SparkSession, args: Arguments) -> None:
    """Filter and sort a table of pairs into export.csv."""
    pairs = pair_csv.open_pairs(spark, args.pairs)
    descending = not args.ascending
    exported = dashboard.export(
        pairs, args.output, args.low, args.high, args.keyword, descending
    )
    print(f"Pairs: {exported.count()}")


def _upload(spark: SparkSession, args: Arguments) -> int:
    """Validate a Parquet table of upload requests, store the documents and optionally publish them."""
    requests = spark.read.schema(tables.SCHEMAS["upload_requests"]).parquet(args.input)
    items = ingestion.ingest_uploads(requests, args.output)
    write_table(uploads.build_responses(items), f"{args.output}/responses")
    _print_counts(
        ingestion.store_uploads(items, DocumentStore(spark, args.store)), "outcome"
    )
    outbox = Outbox(spark, f"{args.output}/outbox")
    return 1 if args.publish and outbox.send(items, open_topic(args.publish)) else 0


def _resend(spark: SparkSession, args: Arguments) -> int:
    """Retry publishing the unsent documents in this output folder's outbox."""
    outbox = Outbox(spark, f"{args.output}/outbox")
    error = outbox.resend(open_topic(args.topic))
    _print_counts(outbox.outcomes(), "outcome")
    return 1 if error else 0


def _import(spark: SparkSession, args: Arguments) -> None:
    """Merge a folder's text files into a store and, with --index, refresh its matches."""
    files = folder.read_folder(spark, args.input)
    store = DocumentStore(spark, args.store)
    if args.index:
        index = PairIndex(spark, args.index, args.match)
        _print_counts(ingestion.refresh_pairs(files, store, index), "change")
    else:
        _print_counts(ingestion.import_folder(files, store), "outcome")


def _generate(spark: SparkSession, args: Arguments) -> None:
    """Write templated documents to a store and optionally publish them to a topic."""
    topic = open_topic(args.publish) if args.publish else None
    ingestion.generate(
        spark, args.count, args.seed, DocumentStore(spark, args.store), topic
    )
    print(f"Documents: {args.count}")


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job until its input is drained, or with --every until it is stopped."""
    if args.job == "folder-pairs":
        consumer = corpus_pairs.FolderWatcher(
            spark, args.input, args.output, args.match
        )
        stream = consumer.ticks()
    elif args.job in _SHARED_JOBS:
        consumer = _SHARED_JOBS[args.job](spark, args)
        table_names = ("raw_files", "upload_requests", "topic_deliveries")
        streams = (
            tables.stream_table(spark, f"{args.input}/{name}", name)
            for name in table_names
        )
        stream = shared_store.all_writes(*streams)
    elif args.job == "upload-pairs":
        consumer = corpus_pairs.UploadMatcher(spark, args.output, args.match)
        stream = tables.stream_table(spark, args.input, "upload_requests")
    else:
        consumer = _TOPIC_JOBS[args.job](spark, args)
        stream = open_topic(args.input, args.start, args.output).follow(spark)
    if args.store and hasattr(consumer, "store"):
        consumer.store.seed(DocumentStore(spark, args.store).current())
    consumer.start(stream, args.every).awaitTermination()
    consumer.result().show()


def _add_match_options(command: argparse.ArgumentParser) -> None:
    choices = {"alphabet": ALPHABETS, "hash_family": HASH_FAMILIES}
    options = command.add_argument_group("the rule for a match")
    for field in fields(MatchSettings):
        flag = "--" + field.name.replace("_", "-")
        if field.type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = {"type": field.type, "choices": choices.get(field.name)}
        options.add_argument(
            flag, default=field.default, help=f"default: {field.default}", **kwargs
        )


def _add_word_set_options(
    command: argparse.ArgumentParser, defaults: WordSetSettings
) -> None:
    options = command.add_argument_group("the rule for similar word sets")
    options.add_argument(
        "--above", type=float, default=defaults.above, help="default: %(default)s"
    )
    options.add_argument(
        "--tables", type=int, default=defaults.tables, help="default: %(default)s"
    )
    rows_help = (
        "hashes per band; default: %(default)s, and 4 beyond some five million texts"
    )
    options.add_argument("--band-rows", type=int, default=defaults.rows, help=rows_help)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="textkin", description="Find near-duplicate text."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    topic_help = "kafka://host:port/topic, or a folder for JSON lines"

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(command=handler)
        for path_arg in path_args:
            command.add_argument(path_arg)
        return command

    command = add_command("run", _run, "input", "output")
    command.add_argument("--limit", type=int, help="take only the first files by name")
    command.add_argument(
        "--evaluate", action="store_true", help="also compare with brute force"
    )
    _add_match_options(command)

    _add_match_options(add_command("match", _match, "store", "index", "output"))

    command = add_command("table", _table, "input", "output")
    command.add_argument("--id-column", default="doc_id")
    command.add_argument("--text-column", default="text")
    command.add_argument(
        "--exact", action="store_true", help="miss no pair; uses no banding"
    )
    _add_match_options(command)

    command = add_command("lines", _lines, "input", "output")
    command.add_argument("--limit", type=int, help="take only the first lines")
    command.add_argument("--seed", type=int, default=WordSetSettings.seed)
    _add_word_set_options(command, WordSetSettings())

    command = add_command("evaluate", _evaluate, "input", "output")
    command.add_argument("--limit", type=int, help="take only the first files by name")
    _add_match_options(command)

    command = add_command("dashboard", _dashboard, "input", "pairs", "output")
    command.add_argument("--threshold", type=float, default=MatchSettings.threshold)
    command.add_argument("--scope", choices=dashboard.SCOPES, default="all")

    command = add_command("export", _export, "pairs", "output")
    command.add_argument("--low", type=float, default=0.0)
    command.add_argument("--high", type=float, default=1.0)
    command.add_argument(
        "--keyword", default="", help="a regular expression for either name"
    )
    command.add_argument("--ascending", action="store_true")

    command = add_command("upload", _upload, "input", "store", "output")
    command.add_argument("--publish", metavar="TOPIC", help=topic_help)

    add_command("resend", _resend, "output").add_argument("topic", help=topic_help)

    command = add_command("import", _import, "input", "store")
    command.add_argument("--index", help="the folder of the store's pair index")
    _add_match_options(command)

    command = add_command("generate", _generate, "store")
    command.add_argument("--count", type=int, default=100)
    command.add_argument("--seed", type=int, default=42)
    command.add_argument("--publish", metavar="TOPIC", help=topic_help)

    command = add_command("stream", _stream)
    jobs = [*_TOPIC_JOBS, "folder-pairs", "upload-pairs", *_SHARED_JOBS]
    command.add_argument("job", choices=jobs)
    command.add_argument(
        "input", help=f"{topic_help}; for the last four jobs, a folder to watch"
    )
    command.add_argument("output", help="the folder for the job's tables and progress")
    command.add_argument("--every", metavar="INTERVAL", help='for example "2 seconds"')
    command.add_argument(
        "--store", help="a store to start from, or to raise alerts against"
    )
    command.add_argument(
        "--index", help="for alerts, that store's pair index, if it has one"
    )
    command.add_argument(
        "--start", choices=["earliest", "latest"], help="where to join a topic"
    )
    _add_match_options(command)
    _add_word_set_options(command, batch_pairs.STREAM_WORD_SETS)
    return parser


def _parse_args(argv: Sequence[str] | None) -> Arguments:
    """Parse arguments and attach validated ``match`` and ``words`` settings before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "job", None) == "alerts" and not args.store:
        parser.error("alerts needs --store")
    try:
        if "bands" in args:
            args.match = MatchSettings(
                *(getattr(args, f.name) for f in fields(MatchSettings))
            )
        if "tables" in args:
            args.words = WordSetSettings(
                args.above, args.tables, args.seed, args.band_rows
            )
    except ValueError as error:
        parser.error(str(error))
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    return args.command(build_session(), args) or 0
