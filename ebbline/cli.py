"""Command-line interface: ``python -m ebbline COMMAND``, or ``ebbline COMMAND`` once installed."""

from __future__ import annotations

import argparse
import sys
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbline import schemas
from ebbline.errors import EbblineError, MissingInputError
from ebbline.models import forecast, lapse, match_review, styles
from ebbline.operators.candidates import (
    APPROXIMATE,
    HIGH_CONFIDENCE_SEARCH,
    EXHAUSTIVE,
    SearchStrategy,
)
from ebbline.operators.master import Merge
from ebbline.operators.reports import Tier
from ebbline.operators.volumes import PRESENT
from ebbline.plans import (
    corrections,
    customers,
    deliverables,
    deliveries,
    reports,
    revenue,
)
from ebbline.plans.analytics import Analytics, publish_analytics, publish_comparison
from ebbline.plans.checks import (
    FALSELY_CHURNED,
    find_duplicate_uploads,
    publish_checks,
    publish_false_churn,
)
from ebbline.plans.full_run import RunSettings, run_all
from ebbline.plans.loading import REJECTED, Loaded, load_sheets, validate_sheets
from ebbline.plans.outputs import Outputs
from ebbline.plans.per_workbook import publish_per_workbook
from ebbline.queries import find_query
from ebbline.session import build_session, job_spools
from ebbline.sources.details import read_detail
from ebbline.sources.listings import Listing
from ebbline.sources.tables import is_parquet, read_parquet
from ebbline.sources.versions import Version
from ebbline.sources.workbooks import is_workbook, read_sheet_rows
from ebbline.streaming.duplicates import DuplicatePairs
from ebbline.streaming.leaders import TtmLeaders
from ebbline.streaming.postings import CustomerActivity, MonthlyRevenue, NewNames
from ebbline.streaming.restatements import RestatedAmounts
from ebbline.streaming.workbooks import WorkbookIngest
from ebbline.thresholds import DEFAULT_THRESHOLDS, Thresholds

STREAM_JOBS = {
    "workbooks": WorkbookIngest,
    "monthly-revenue": MonthlyRevenue,
    "customer-activity": CustomerActivity,
    "new-names": NewNames,
    "duplicate-pairs": DuplicatePairs,
    "restatements": RestatedAmounts,
    "ttm-leaders": TtmLeaders,
}
MAX_DISPLAY_ROWS = 50


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


OPTIONS = {
    "--output": {"required": True, "help": "folder in which the jobs publish"},
    "--input": {
        "required": True,
        "help": "workbook, folder of workbooks or .parquet sheet rows",
    },
    "--master": {
        "help": "customer master: published, CSV, .xlsx or .parquet [OUTPUT/master]"
    },
    "--detail": {
        "help": "revenue detail: published, .xlsx or .parquet [OUTPUT/revenue]"
    },
    "--analytics": {"help": "analytics: published or .xlsx [OUTPUT/analytics]"},
    "--profiles": {
        "required": True,
        "help": "Parquet table of named threshold settings",
    },
    "--before": {"required": True, "help": "output folder of the earlier run"},
    "--after": {"required": True, "help": "output folder of the later run"},
    "--postings": {"required": True, "help": "Parquet table of invoice postings"},
    "--restatements": {
        "required": True,
        "help": "Parquet table of restated monthly amounts",
    },
    "--links": {
        "required": True,
        "help": "Parquet table of flagged name pairs with verdicts",
    },
    "--edits": {"help": "Parquet log of edits to the master"},
    "--delivery": {"required": True, "help": "folder of received xlsx files"},
    "--volumes": {
        "type": int,
        "default": 1,
        "help": "least number of files per spreadsheet [1]",
    },
    "--config": {"help": "YAML file of thresholds"},
    "--merge": _flag_option("apply the suggested consolidations without review"),
    "--high-rows-only": _flag_option(
        "with --merge, rewrite only the master's HIGH rows"
    ),
    "--approximate": _flag_option("match names faster, missing some weak pairs"),
    "--confident-only": _flag_option(
        "list only the HIGH matches: far faster, with the same merges"
    ),
    "--strict": _flag_option("fail on a faulty workbook instead of setting it aside"),
    "--reports": _flag_option("also publish the churn report and the segment matrix"),
    "--charts": _flag_option("also publish the data of the charts"),
    "--workbooks": _flag_option("also publish the results as xlsx files"),
    "--count-warmup": _flag_option(
        "count the first eleven months in top-ten persistence"
    ),
    "--resume": _flag_option("go on with the last run, keeping its finished stages"),
    "--tier": {
        "choices": [tier.value for tier in Tier],
        "default": Tier.HIGH_VALUE.value,
        "help": "the customers to list [%(default)s]",
    },
    "job": {"choices": list(STREAM_JOBS)},
    "name": {"help": "a function of ebbline.queries, such as cohort_retention"},
    "--data": {
        "required": True,
        "help": "folder that holds the input tables as NAME.parquet",
    },
    "--inbox": {"required": True, "help": "folder in which Parquet files arrive"},
    "--interval": {"help": "keep running and look this often, such as '5 minutes'"},
}


def run(args: Namespace, outputs: Outputs) -> None:
    """Run the full pipeline: customer master, revenue detail and analytics."""
    settings = RunSettings(
        input=args.input,
        output=args.output,
        master=args.master,
        merge=_get_merge_mode(args),
        reports=args.reports,
        charts=args.charts,
        workbooks=args.workbooks,
        strict=args.strict,
        search=_get_search_mode(args),
        thresholds=_load_thresholds(args),
        tier=Tier(args.tier),
        count_warmup=args.count_warmup,
    )
    run_all(
        outputs.spark, settings, args.resume, lambda step: print(f"Finished {step}")
    )
    for stage in (outputs.master, outputs.revenue, outputs.analytics):
        _print_version_summary(stage.current())


def validate(args: Namespace, outputs: Outputs) -> Version:
    """List the workbooks that cannot be loaded, and quarantine their rows."""
    version = validate_sheets(_load_sheet_rows(args, outputs), outputs, args.strict)
    version.read(REJECTED).orderBy("source", "sheet").show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    return version


def check(args: Namespace, outputs: Outputs) -> Version:
    """Check for revenue a run would reject, drop or double-count, and for errors in the master."""
    master = customers.load_active_master(outputs, args.master)
    files = _list_input_files(args, outputs)
    sheet_rows = read_sheet_rows(outputs.spark, args.input, files, args.store)
    return publish_checks(
        sheet_rows, outputs, master, files and find_duplicate_uploads(files)
    )


def prepare_customers(args: Namespace, outputs: Outputs) -> Version:
    """Build or update the customer master, with an editable copy for review."""
    previous_mapping = customers.load_active_mapping(outputs, args.master)
    load_result = _loaded(args, outputs)
    return customers.publish_master(
        load_result,
        outputs,
        previous_mapping,
        _get_merge_mode(args),
        _get_search_mode(args),
    )


def accept_review(args: Namespace, outputs: Outputs) -> Version:
    """Publish the edited copy of the master, and any logged edits, as a new version."""
    return customers.publish_reviewed_master(outputs, _load_edits(args, outputs.spark))


def update_mapping(args: Namespace, outputs: Outputs) -> Version:
    """Initialize the stored mapping from a master, and merge logged edits into it."""
    if args.master or outputs.mapping.latest() is None:
        mapping = customers.load_active_mapping(outputs, args.master)
        if mapping is None:
            raise MissingInputError(f"Master not found: {outputs.master.folder}")
        customers.store_mapping(mapping, outputs)
    if args.edits:
        customers.merge_mapping_edits(_load_edits(args, outputs.spark), outputs)
    return outputs.mapping.current()


def prepare_revenue(args: Namespace, outputs: Outputs) -> Version:
    """Flatten the sheets into revenue detail, using the master's customer names."""
    mapping = customers.load_active_mapping(outputs, args.master)
    return revenue.publish_detail(_loaded(args, outputs), outputs, mapping)


def prepare_postings(args: Namespace, outputs: Outputs) -> Version:
    """Aggregate invoice postings into revenue detail, using the master's customer names."""
    postings = read_parquet(
        outputs.spark, args.postings, schemas.REVENUE_POSTINGS, "Postings"
    )
    mapping = customers.load_active_mapping(outputs, args.master)
    return revenue.publish_postings_detail(postings, outputs, mapping)


def analytics(args: Namespace, outputs: Outputs) -> Version:
    """Publish the seven analytics tables derived from the revenue detail."""
    detail = _load_detail(args, outputs)
    thresholds = _load_thresholds(args)
    version = publish_analytics(
        detail, outputs, thresholds, count_warmup=args.count_warmup
    )
    return (
        deliverables.publish_analytics_workbook(version, outputs)
        if args.workbooks
        else version
    )


def compare(args: Namespace, outputs: Outputs) -> Version:
    """List the customers whose metrics or classifications differ between two runs."""
    before, after = (
        Outputs(outputs.spark, folder) for folder in (args.before, args.after)
    )
    return publish_comparison(before, after, outputs)


def false_churn(args: Namespace, outputs: Outputs) -> Version:
    """Find inactive and churned customers who continued buying under a near-identical name."""
    version = publish_false_churn(
        _load_detail(args, outputs), outputs, _load_thresholds(args)
    )
    sorted_df = version.read(FALSELY_CHURNED).orderBy(
        "lifetime_revenue", ascending=False
    )
    sorted_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return version


def churn_report(args: Namespace, outputs: Outputs) -> Version:
    """List customers by value tier and churn status, with subtotals."""
    analytics_tables = _analytics(args, outputs)
    version = reports.publish_churn_report(
        analytics_tables, outputs, Tier(args.tier), _load_thresholds(args)
    )
    listing_df = version.read(reports.LISTING).orderBy("section", "position")
    columns = [
        "display_name",
        "status",
        "lifetime_label",
        "ttm_label",
        "peak_label",
        "months_since",
    ]
    listing_df.select("section", *columns).show(MAX_DISPLAY_ROWS, truncate=False)
    version.read(reports.SUBTOTALS).drop("total_revenue", "avg_revenue").show(
        truncate=False
    )
    return version


def segment_matrix(args: Namespace, outputs: Outputs) -> Version:
    """Tabulate customers and revenue by value tier and status."""
    version = reports.publish_segment_matrix(
        _analytics(args, outputs), outputs, _load_thresholds(args)
    )
    for table in (reports.CUSTOMER_COUNTS, reports.REVENUE_LABELS):
        version.read(table).show(truncate=False)
    version.read(reports.INSIGHTS).show(truncate=False, vertical=True)
    return version


def profile_reports(args: Namespace, outputs: Outputs) -> Version:
    """Publish the churn report and the segment matrix for each threshold profile."""
    profiles = read_parquet(
        outputs.spark, args.profiles, schemas.THRESHOLD_PROFILES, "Profiles"
    )
    analytics_tables = _analytics(args, outputs)
    return reports.publish_profile_reports(
        analytics_tables, profiles, outputs, _load_thresholds(args)
    )


def charts(args: Namespace, outputs: Outputs) -> Version:
    """Publish the data for the Pareto, concentration and segment charts."""
    return reports.publish_chart_data(
        _analytics(args, outputs), outputs, _load_thresholds(args)
    )


def workbooks(args: Namespace, outputs: Outputs) -> Version:
    """Publish the latest master, detail, analytics and reports as xlsx files."""
    customers.sync_reviewed_master(outputs)
    return deliverables.publish_workbooks(outputs, min_volumes=max(args.volumes, 1))


def check_delivery(args: Namespace, outputs: Outputs) -> Version:
    """Check that received spreadsheets are complete, and list missing or unexpected files."""
    version = deliveries.publish_delivery_check(args.delivery, outputs, args.strict)
    version.read(deliveries.SPREADSHEETS).orderBy("spreadsheet").show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    files_df = version.read(deliveries.RECEIVED_FILES)
    files_df.filter(files_df.state != PRESENT).orderBy("path").show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    return version


def per_workbook(args: Namespace, outputs: Outputs) -> Version:
    """Run the full pipeline separately for each workbook, and export xlsx files for each owner."""
    sheet_rows = _load_sheet_rows(args, outputs)
    return publish_per_workbook(
        sheet_rows, outputs, _get_merge_mode(args), _load_thresholds(args)
    )


def restate(args: Namespace, outputs: Outputs) -> Version:
    """Merge restated amounts into the stored monthly table, and refresh the customer metrics."""
    restatements = read_parquet(
        outputs.spark, args.restatements, schemas.RESTATEMENTS, "Restatements"
    )
    if args.detail or outputs.monthly.latest() is None:
        corrections.initialize_monthly_table(_load_detail(args, outputs), outputs)
        corrections.publish_customer_metrics(outputs, _load_thresholds(args))
    corrections.merge_restatements(restatements, outputs)
    return corrections.publish_customer_metrics(outputs, _load_thresholds(args))


def stream(args: Namespace, outputs: Outputs) -> None:
    """Incrementally update a table from the files that arrive in an inbox folder."""
    job_class = STREAM_JOBS[args.job]
    folder = f"{args.output}/streams/{args.job}"
    if job_class in (MonthlyRevenue, NewNames):
        job = job_class(
            outputs.spark, folder, customers.load_active_mapping(outputs, args.master)
        )
    elif job_class is CustomerActivity:
        job = job_class(outputs.spark, folder, _load_thresholds(args))
    else:
        job = job_class(outputs.spark, folder)
    job.run(args.inbox, args.interval)
    print(f"{job.versions.folder} holds {job.result().count()} rows")


def lapse_risk(args: Namespace, outputs: Outputs) -> Version:
    """Train a model to predict which customers will make no purchase for a year."""
    return lapse.publish_lapse_risk(
        _load_detail(args, outputs), outputs, _load_thresholds(args)
    )


def revenue_forecast(args: Namespace, outputs: Outputs) -> Version:
    """Train a model to forecast each customer's revenue for the next twelve months."""
    return forecast.publish_forecast(_load_detail(args, outputs), outputs)


def buying_styles(args: Namespace, outputs: Outputs) -> Version:
    """Cluster customers by purchasing behavior."""
    return styles.publish_buying_styles(_load_detail(args, outputs), outputs)


def match_model(args: Namespace, outputs: Outputs) -> Version:
    """Train a model on past verdicts to predict which flagged name pairs are the same customer."""
    links = read_parquet(outputs.spark, args.links, schemas.NAME_LINKS, "Links")
    return match_review.publish_match_model(links, outputs)


def query(args: Namespace, outputs: Outputs) -> Version:
    """Run a predefined query on a folder of input tables."""
    result = find_query(args.name)(outputs.spark, args.data)
    with outputs.of(f"queries/{args.name}").publishing() as version:
        version.write("result", result)
    version.read("result").show(MAX_DISPLAY_ROWS)
    return version


# Maps each command to the options it takes in addition to --output.
COMMANDS = {
    run: "--input --master --merge --high-rows-only --approximate --confident-only --strict "
    "--reports --tier --charts --workbooks --count-warmup --resume --config",
    validate: "--input --strict",
    check: "--input --master",
    prepare_customers: "--input --master --merge --high-rows-only --approximate --confident-only "
    "--strict",
    accept_review: "--edits",
    update_mapping: "--master --edits",
    prepare_revenue: "--input --master --strict",
    prepare_postings: "--postings --master",
    analytics: "--detail --count-warmup --workbooks --config",
    compare: "--before --after",
    false_churn: "--detail --config",
    churn_report: "--analytics --tier --config",
    segment_matrix: "--analytics --config",
    profile_reports: "--analytics --profiles --config",
    charts: "--analytics --config",
    workbooks: "--volumes",
    check_delivery: "--delivery --strict",
    per_workbook: "--input --merge --high-rows-only --config",
    restate: "--restatements --detail --config",
    stream: "job --inbox --interval --master --config",
    lapse_risk: "--detail --config",
    revenue_forecast: "--detail",
    buying_styles: "--detail",
    match_model: "--links",
    query: "name --data",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ebbline", description="Customer revenue analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in ["--output", *options.split()]:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "high_rows_only", False) and not args.merge:
        parser.error("--high-rows-only needs --merge")
    if getattr(args, "confident_only", False) and (
        args.approximate or args.high_rows_only
    ):
        parser.error(
            "--confident-only goes with neither --approximate nor --high-rows-only"
        )
    try:
        spark = SparkSession.getActiveSession() or build_session()
        with job_spools(spark, drop_shuffles=False) as args.store:
            if version := args.command(args, Outputs(spark, args.output)):
                _print_version_summary(version)
    except EbblineError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _print_version_summary(version: Version) -> None:
    print(f"Published {version.path}")
    for name, value in version.notes.items():
        print(f"  {name.replace('_', ' ')}: {value}")
    if REJECTED in version.tables:
        print(
            f"  rejected workbooks: {version.read(REJECTED).select('source').distinct().count()}"
        )


def _load_thresholds(args: Namespace) -> Thresholds:
    return Thresholds.from_file(args.config) if args.config else DEFAULT_THRESHOLDS


def _get_merge_mode(args: Namespace) -> Merge:
    if not args.merge:
        return Merge.NOTHING
    return Merge.HIGH_ROWS if args.high_rows_only else Merge.WHOLE_NAMES


def _get_search_mode(args: Namespace) -> SearchStrategy:
    if args.confident_only:
        return HIGH_CONFIDENCE_SEARCH
    return APPROXIMATE if args.approximate else EXHAUSTIVE


def _list_input_files(args: Namespace, outputs: Outputs) -> Listing | None:
    if is_parquet(args.input):
        return None
    return Listing.of(outputs.spark, args.input, output=outputs.folder)


def _load_sheet_rows(args: Namespace, outputs: Outputs) -> DataFrame:
    return read_sheet_rows(
        outputs.spark, args.input, _list_input_files(args, outputs), args.store
    )


def _loaded(args: Namespace, outputs: Outputs) -> Loaded:
    return load_sheets(_load_sheet_rows(args, outputs), args.strict, store=args.store)


def _load_detail(args: Namespace, outputs: Outputs) -> DataFrame:
    return read_detail(outputs.spark, args.detail or outputs.revenue.folder)


def _analytics(args: Namespace, outputs: Outputs) -> Analytics:
    if args.analytics and is_workbook(args.analytics):
        return deliverables.analytics_in_workbook(outputs.spark, args.analytics)
    return Analytics.published_in(
        outputs.spark, args.analytics or outputs.analytics.folder
    )


def _load_edits(args: Namespace, spark: SparkSession) -> DataFrame | None:
    return (
        read_parquet(spark, args.edits, schemas.MASTER_EDITS, "Edits")
        if args.edits
        else None
    )
