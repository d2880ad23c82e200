"""Command-line interface: `python -m bounceback <command>` or `spark-submit bounceback/__main__.py <command>`."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from bounceback.audits import queries as audit_queries
from bounceback.audits.cohort import sort_by_frequency
from bounceback.concepts import COMORBIDITIES, DIABETES, CohortRules
from bounceback.evaluation import queries as evaluation_queries
from bounceback.evaluation.calibration import CALIBRATIONS
from bounceback.jobs import queries as job_queries
from bounceback.jobs.chain import run_chain
from bounceback.jobs.cohort import (
    COHORT_INPUTS,
    MAX_LOSS,
    discharge_locations,
    publish_cohort,
    run_cohort_job,
    warehouse_cohort,
)
from bounceback.jobs.features import run_feature_job
from bounceback.jobs.risk_run import run_export_to_risks
from bounceback.jobs.scoring import run_scoring_job, run_training_job
from bounceback.jobs.staging import stage_export
from bounceback.jobs.warehouse import SOURCES, Warehouse
from bounceback.models import queries as model_queries
from bounceback.models.risk_model import CLASSIFIERS
from bounceback.models.study import run_study
from bounceback.plans import queries as plan_queries
from bounceback.plans.matching import Matching
from bounceback.plans.study_data import StudyData
from bounceback.session import build_session
from bounceback.sources.export import ExportError, open_export
from bounceback.sql_rules import RULE_FILES, load_rules, run_script
from bounceback.storage.keyed_table import KeyedTable
from bounceback.storage.releases import Publication, ReleaseError
from bounceback.storage.tables import save_table
from bounceback.streaming import labels, labs, medications, monitor, scoring
from bounceback.streaming.feeds import StreamJob, read_feed

PREVIEW_ROWS = 20

QUERIES = {
    name: function
    for module in (
        plan_queries,
        audit_queries,
        evaluation_queries,
        model_queries,
        job_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Source table that each streaming job reads from its feed.
FEEDS = {
    "labels": "admissions",
    "last-labs": "labevents",
    "daily-labs": "labevents",
    "medications": "prescriptions",
    "scoring": "admissions",
    "calibration": "risk_scores",
}

_PATHS = {
    "export-dir": "folder of <table>.csv.gz files",
    "data-dir": "folder of <table>.parquet tables",
    "cohort": "the saved cohort",
    "gem": "CSV file of ICD-9 to ICD-10 candidates",
    "features": "the saved modelling table",
    "model": "folder of a saved model",
    "feed": "folder in which Parquet files arrive",
    "schema": "catalog schema that holds admissions and diagnoses_icd",
    "out": "where to write",
}


def _print_all(df: DataFrame) -> None:
    """Print all rows, one partition at a time. Quote strings to show padding and distinguish empty from null."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator(prefetchPartitions=True):
        print(
            *[json.dumps(value, ensure_ascii=False, default=str) for value in row],
            sep="\t",
        )


def _cohort(spark: SparkSession, args: Namespace) -> None:
    """Build the labelled cohort from a CSV export."""
    rules = CohortRules(
        keep_unknown_location=not args.strict, horizon_days=args.horizon_days
    )
    if args.check_discharge_locations:
        locations = discharge_locations(spark, args.export_dir)
        _print_all(
            sort_by_frequency(save_table(locations, args.out))
            if args.out
            else locations
        )
    elif args.publish:
        publish_cohort(
            open_export(spark, args.export_dir, COHORT_INPUTS),
            args.publish,
            rules,
            args.max_loss,
        )
    else:
        run_cohort_job(spark, args.export_dir, args.out, rules)


def _warehouse_cohort(spark: SparkSession, args: Namespace) -> None:
    """Build the strict cohort from catalog tables."""
    save_table(warehouse_cohort(spark, args.schema), args.out)


def _features(spark: SparkSession, args: Namespace) -> None:
    """Add all features to a saved cohort."""
    paths = args.export_dir, args.cohort, args.gem, args.out
    run_feature_job(
        spark,
        *paths,
        args.categories,
        args.prefix_rules,
        args.drug_edits,
        args.real_words,
    )


def _warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load staged tables into a schema bucketed by stay, and publish the affected cohort and feature tables."""
    warehouse = Warehouse(spark, args.schema, args.location, args.buckets)
    if args.data_dir:
        warehouse.load(StudyData.from_parquet(spark, args.data_dir), args.tables)
    warehouse.build_features(categories=args.categories)


def _releases(spark: SparkSession, args: Namespace) -> None:
    """List the releases of a published view, optionally restoring one first."""
    view = Publication(spark, args.view)
    if args.restore:
        view.restore(args.restore)
    current = view.current()
    for release in view.releases():
        print(release, *["(current)"] * (release == current))


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a custom SQL script with the tables, rules, cohort and features available by name."""
    load_rules(spark, StudyData.from_parquet(spark, args.data_dir), *args.rules)
    parameters = {
        name: int(text) if text.removeprefix("-").isdecimal() else text
        for name, text in args.set
    }
    result = run_script(spark, Path(args.file).read_text(encoding="utf-8"), parameters)
    if args.out:
        save_table(result, args.out)
    else:
        _print_all(result)


def _chain(spark: SparkSession, args: Namespace) -> None:
    """Build the cohort and then the features, resuming an earlier run."""
    settings = args.categories, args.prefix_rules, args.drug_edits, args.real_words
    _print_all(
        run_chain(
            spark,
            args.export_dir,
            args.gem,
            args.out,
            args.stop_after_cohort,
            *settings,
        )
    )


def _stage(spark: SparkSession, args: Namespace) -> None:
    """Load a CSV export into Parquet tables and show control totals."""
    _print_all(stage_export(spark, args.export_dir, args.data_dir))


def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit, calibrate and save a risk model."""
    run_training_job(
        spark, args.features, args.model, args.classifier, args.calibration
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Write a risk score for every stay in a modelling table."""
    run_scoring_job(spark, args.model, args.features, args.out)


def _risks(spark: SparkSession, args: Namespace) -> None:
    """Train a model from a CSV export using all comorbidity categories, then run batch and streaming scoring."""
    extra_categories = {name: prefixes for name, *prefixes in args.add_category}
    run_export_to_risks(spark, args.export_dir, args.gem, args.out, extra_categories)


def _study(spark: SparkSession, args: Namespace) -> None:
    """Choose the best-calibrated model and write its model card."""
    _print_all(
        run_study(
            spark.read.parquet(args.features),
            args.out,
            Matching.load(spark, args.features),
        )
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Show or save one of the named tables and reports."""
    options = {"output_dir": args.keep_in} if args.keep_in else {}
    result = QUERIES[args.name](spark, args.data_dir, **options)
    if args.out:
        saved = save_table(result, args.out)
        print(f"Saved all {saved.count()} rows to {args.out}")
        saved.show(PREVIEW_ROWS, truncate=False)
    else:
        _print_all(result)


def _stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    data = StudyData.from_parquet(spark, args.data_dir)
    feed = read_feed(spark, FEEDS[args.name], args.feed)
    match args.name:
        case "labels":
            return labels.build_label_job(feed, data.diagnoses_icd, args.out)
        case "last-labs":
            return labs.build_last_value_job(feed, data.stays, args.out)
        case "daily-labs":
            return labs.daily_summary_job(feed, args.out)
        case "medications":
            return medications.build_medication_job(
                feed, data.stays, args.out, args.drug_edits, args.real_words
            )
        case "scoring":
            return scoring.build_scoring_job(feed, data, args.model, args.out)
        case _:
            return monitor.build_calibration_job(feed, data.cohort, args.out)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that incrementally updates a stored table from a feed."""
    _stream_job(spark, args).start(args.interval, args.partitions).awaitTermination()


def _rewrite(spark: SparkSession, args: Namespace) -> None:
    """Compact each stored table into one folder, and list the folders that can then be expired."""
    for path in args.tables:
        for folder in KeyedTable.open(spark, path).rewrite():
            print(folder)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="bounceback", description="Hospital readmission analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *path_options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, help=_PATHS[option])
        return subparser

    cohort = add_command("cohort", _cohort, "export-dir")
    output_group = cohort.add_mutually_exclusive_group()
    output_group.add_argument(
        "--out", help="where to write the cohort, or the list of locations"
    )
    output_group.add_argument(
        "--publish",
        metavar="VIEW",
        help="catalog view to show the cohort, once it is complete",
    )
    cohort.add_argument(
        "--max-loss",
        type=float,
        default=MAX_LOSS,
        help="share of the published stays that may go",
    )
    cohort.add_argument(
        "--check-discharge-locations",
        action="store_true",
        help="only list the locations",
    )
    cohort.add_argument(
        "--strict", action="store_true", help="drop stays without a discharge location"
    )
    cohort.add_argument("--horizon-days", type=int, default=DIABETES.horizon_days)

    add_command("warehouse-cohort", _warehouse_cohort, "schema", "out")

    features = add_command("features", _features, "export-dir", "cohort", "gem", "out")
    chain = add_command("chain", _chain, "export-dir", "gem", "out")
    chain.add_argument(
        "--stop-after-cohort",
        action="store_true",
        help="leave the features to a later run",
    )
    for subparser in (features, chain):
        subparser.add_argument(
            "--prefix-rules",
            help="CSV file of prefix and category, used instead of the code map",
        )
        category_group = subparser.add_mutually_exclusive_group()
        category_group.add_argument(
            "--categories",
            nargs="+",
            default=COMORBIDITIES,
            help="comorbidities to flag",
        )
        category_group.add_argument(
            "--all-categories",
            dest="categories",
            action="store_const",
            help="flag all that the rules table lists",
        )

    add_command("stage", _stage, "export-dir", "data-dir")

    warehouse = add_command("warehouse", _warehouse, "schema")
    warehouse.add_argument("--data-dir", help=f"{_PATHS['data-dir']} to load first")
    warehouse.add_argument(
        "--tables", nargs="+", choices=SOURCES, default=SOURCES, help="load only these"
    )
    warehouse.add_argument("--location", help="folder for the tables of a new schema")
    warehouse.add_argument(
        "--buckets",
        type=int,
        help="by default as before, or else the shuffle partitions",
    )
    warehouse.add_argument(
        "--categories", nargs="+", default=COMORBIDITIES, help="comorbidities to flag"
    )

    releases = add_command("releases", _releases)
    releases.add_argument(
        "view", help="a view made by `cohort --publish` or `warehouse`"
    )
    releases.add_argument(
        "--restore", metavar="RELEASE", help="the release to show from now on"
    )

    sql = add_command("sql", _sql, "data-dir")
    sql.add_argument(
        "file",
        help="statements that each end a line with a semicolon; the last gives the result",
    )
    sql.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="binds :NAME",
    )
    sql.add_argument(
        "--rules",
        nargs="+",
        choices=list(RULE_FILES),
        default=[],
        help="load only these, in this order",
    )
    sql.add_argument("--out", help="where to write the result")

    train = add_command("train", _train, "features", "model")
    train.add_argument(
        "--classifier", choices=list(CLASSIFIERS), default="logistic_regression"
    )
    train.add_argument("--calibration", choices=list(CALIBRATIONS), default="platt")

    add_command("score", _score, "model", "features", "out")
    add_command("study", _study, "features", "out")

    risks = add_command("risks", _risks, "export-dir", "gem", "out")
    risks.add_argument(
        "--add-category",
        nargs="+",
        action="append",
        default=[],
        metavar=("NAME", "PREFIX"),
        help="a further comorbidity and the prefixes of its ICD-10 codes; may be repeated",
    )

    query = add_command("query", _query, "data-dir")
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:30} {function.__doc__.splitlines()[0]}"
        for name, function in QUERIES.items()
    )
    query.add_argument(
        "name",
        choices=sorted(QUERIES),
        metavar="name",
        help="one of those listed below",
    )
    query.add_argument("--out", help="where to write the result")
    query.add_argument(
        "--keep-in", help="folder for the models or stored tables that the query saves"
    )

    stream = add_command("stream", _stream, "data-dir", "feed", "out")
    stream.add_argument("name", choices=list(FEEDS))
    stream.add_argument("--model", help=f"{_PATHS['model']}; needed for scoring")
    stream.add_argument(
        "--interval",
        help="time between batches, such as '5 minutes'; else catch up and stop",
    )
    stream.add_argument(
        "--partitions",
        type=int,
        help="partitions of the stream's state; fixed by the first run",
    )

    for subparser in (features, chain, stream):
        subparser.add_argument(
            "--drug-edits",
            type=int,
            default=0,
            help="also classify names misspelt by so many edits",
        )
        subparser.add_argument(
            "--real-words",
            nargs="+",
            default=[],
            help="words that only resemble a drug's keyword",
        )

    rewrite = add_command("rewrite", _rewrite)
    rewrite.add_argument(
        "tables",
        nargs="+",
        metavar="path",
        help="a table that a stream or a refresh keeps current",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse and validate the arguments, then run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.run is _cohort and not (
        args.out or args.publish or args.check_discharge_locations
    ):
        parser.error("cohort needs --out, --publish or --check-discharge-locations")
    if args.run is _risks and any(len(category) < 2 for category in args.add_category):
        parser.error("--add-category needs a name and at least one prefix")
    if args.run is _stream and args.name == "scoring" and not args.model:
        parser.error("stream scoring needs --model")
    if (
        args.run is _stream
        and args.name != "medications"
        and (args.drug_edits or args.real_words)
    ):
        parser.error(
            "--drug-edits and --real-words are for stream medications; scoring takes them from its model"
        )
    if args.run in (_features, _chain, _stream) and args.drug_edits < 0:
        parser.error("--drug-edits cannot be negative")
    if (
        args.run is _query
        and args.keep_in
        and "output_dir" not in inspect.signature(QUERIES[args.name]).parameters
    ):
        parser.error(
            f"{args.name} saves nothing of its own, so --keep-in does not apply"
        )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("bounceback").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (ExportError, FileExistsError, FileNotFoundError, ReleaseError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
