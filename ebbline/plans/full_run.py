"""End-to-end pipeline from raw sheets to analytics and reports, run as resumable stages."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators.candidates import EXHAUSTIVE, SearchStrategy
from ebbline.operators.mapping import apply_mapping
from ebbline.operators.master import Merge, extract_mapping, build_merged_mapping
from ebbline.operators.reports import Tier
from ebbline.plans.analytics import (
    Analytics,
    ProgressCallback,
    publish_analytics,
    silent,
)
from ebbline.plans.checks import find_duplicate_uploads
from ebbline.plans.customers import (
    read_reviewed_mapping,
    load_active_mapping,
    publish_master,
    sync_reviewed_master,
)
from ebbline.plans.deliverables import publish_workbooks
from ebbline.plans.loading import Loaded, load_sheets
from ebbline.plans.outputs import Outputs
from ebbline.plans.reports import (
    publish_chart_data,
    publish_churn_report,
    publish_segment_matrix,
)
from ebbline.plans.revenue import publish_detail
from ebbline.schemas import CUSTOMER_MASTER
from ebbline.session import (
    Materializer,
    run_concurrently,
    materialize,
    submit_action,
    temporary_spools,
)
from ebbline.sources.details import read_detail
from ebbline.sources.listings import Listing
from ebbline.sources.masters import MASTER_TABLE, fingerprint_master
from ebbline.sources.tables import is_parquet
from ebbline.sources.versions import Version, VersionStore
from ebbline.sources.workbooks import read_sheet_rows
from ebbline.thresholds import DEFAULT_THRESHOLDS, Thresholds

# Maps each stage's version store to the job that publishes to it.
Stages = dict[VersionStore, Callable[[], Version]]


@dataclass(frozen=True)
class RunSettings:
    """Run inputs, outputs and options. If ``master`` is unset, reuse the output folder's master."""

    input: str
    output: str
    master: str | None = None
    merge: Merge = Merge.NOTHING
    reports: bool = False
    charts: bool = False
    workbooks: bool = False
    strict: bool = False
    search: SearchStrategy = EXHAUSTIVE
    thresholds: Thresholds = DEFAULT_THRESHOLDS
    tier: Tier = Tier.HIGH_VALUE
    count_warmup: bool = False


def run_all(
    spark: SparkSession,
    settings: RunSettings,
    resume: bool = False,
    progress: ProgressCallback = silent,
) -> Outputs:
    """Publish the master, revenue detail, analytics and any optional outputs in ``settings``.

    Each stage is tagged with its run number. With ``resume``, the latest run continues from its
    first unfinished stage, provided that the settings, input and configured master are unchanged;
    otherwise a new run starts. The sheets are loaded at most once, and only if a stage
    needs them.
    """
    listing, master_fingerprint = run_concurrently(
        spark,
        [
            lambda: Listing.of(spark, settings.input, output=settings.output),
            lambda: settings.master and fingerprint_master(spark, settings.master),
        ],
    )
    run_fingerprint = [repr(settings), listing.stamp(), master_fingerprint]
    record = _get_or_create_run_record(
        Outputs(spark, settings.output), settings, run_fingerprint, resume
    )
    with temporary_spools(spark) as store:
        run = _PipelineRun(record, settings, listing, store, progress)
        run.finish()
    return Outputs(spark, settings.output)


def _get_or_create_run_record(
    outputs: Outputs, settings: RunSettings, run_fingerprint: list, resume: bool
) -> Version:
    """Return the record of the run to resume, or publish a new one.

    The record pins the previous master version, so a restart never mistakes the run's own master
    for the previous one.
    """
    latest = outputs.runs.latest()
    if resume and latest and latest.notes["identity"] == run_fingerprint:
        return latest
    prev_master = None if settings.master else sync_reviewed_master(outputs)
    with outputs.runs.publishing(
        identity=run_fingerprint, previous_master=prev_master and prev_master.number
    ) as record:
        return record


class _PipelineRun:
    def __init__(
        self,
        record: Version,
        settings: RunSettings,
        listing: Listing,
        store: Materializer,
        progress: ProgressCallback,
    ):
        self.spark = record.spark
        self.record = record
        self.settings = settings
        self.listing = listing
        self.store = store
        self.progress = progress
        self.outputs = Outputs(self.spark, settings.output, run=record.number)
        self.has_published = False

    def finish(self) -> None:
        if self._can_map_without_master and not self._is_finished(self.outputs.master):
            self._complete_while_matching()
        else:
            self._complete({self.outputs.master: self._master})
            mapping = extract_mapping(
                self.outputs.master.current().read(MASTER_TABLE, CUSTOMER_MASTER)
            )
            self._complete({self.outputs.revenue: lambda: self._revenue(mapping)})
            detail = read_detail(self.spark, self.outputs.revenue.folder)
            self._complete({self.outputs.analytics: lambda: self._analytics(detail)})
        self._complete(self._optional_stages())

    @property
    def _can_map_without_master(self) -> bool:
        """Whether the mapping can be computed without waiting for the master stage.

        Unmerged matches affect no metrics, and whole-name merging uses only HIGH matches.
        """
        merge = self.settings.merge
        search = self.settings.search
        return merge is Merge.NOTHING or (
            merge is Merge.WHOLE_NAMES and search == EXHAUSTIVE
        )

    def _complete_while_matching(self) -> None:
        """Run the master, revenue and analytics stages concurrently, publishing them in order.

        This keeps the search for low-confidence matches from blocking metric computation.
        """
        revenue, mapping = self._loaded.revenue, self._previous_mapping
        self.has_published, futures = True, []

        def submit_stage(stage: VersionStore, job: Callable[[], Version]) -> None:
            stage.after = futures[-1] if futures else None
            futures.append(
                submit_action(self.spark, pool, partial(self._complete, {stage: job}))
            )

        with ThreadPoolExecutor() as pool:
            submit_stage(self.outputs.master, self._master)
            if self.settings.merge is Merge.WHOLE_NAMES:
                mapping = materialize(build_merged_mapping(revenue, mapping))
            submit_stage(self.outputs.revenue, lambda: self._revenue(mapping))
            submit_stage(
                self.outputs.analytics,
                lambda: self._analytics(apply_mapping(revenue, mapping)),
            )
            for future in futures:
                future.result()

    def _complete(self, stages: Stages) -> None:
        """Run independent stages concurrently. Running a stage invalidates all downstream ones."""
        pending = [
            stage
            for stage in stages
            if self.has_published or not self._is_finished(stage)
        ]
        run_concurrently(self.spark, [stages[stage] for stage in pending])
        for stage in pending:
            self.has_published = True
            self.progress(stage.name)

    def _is_finished(self, stage: VersionStore) -> bool:
        latest = stage.latest()
        return latest is not None and latest.notes.get("run") == self.record.number

    @cached_property
    def _loaded(self) -> Loaded:
        rows = read_sheet_rows(
            self.spark, self.settings.input, self.listing, self.store
        )
        return load_sheets(rows, self.settings.strict, store=self.store)

    @cached_property
    def _previous_mapping(self) -> DataFrame | None:
        """Snapshot the previous mapping so all stages agree even if the master is being edited."""
        if self.settings.master:
            return materialize(load_active_mapping(self.outputs, self.settings.master))
        version_number = self.record.notes["previous_master"]
        return (
            materialize(
                read_reviewed_mapping(self.outputs.master.numbered(version_number))
            )
            if version_number
            else None
        )

    def _master(self) -> Version:
        merge = self.settings.merge
        search = self.settings.search
        return publish_master(
            self._loaded, self.outputs, self._previous_mapping, merge, search
        )

    def _revenue(self, mapping: DataFrame | None) -> Version:
        duplicate_uploads = (
            None
            if is_parquet(self.settings.input)
            else find_duplicate_uploads(self.listing)
        )
        return publish_detail(self._loaded, self.outputs, mapping, duplicate_uploads)

    def _analytics(self, detail: DataFrame) -> Version:
        thresholds = self.settings.thresholds
        count_warmup = self.settings.count_warmup
        return publish_analytics(
            detail, self.outputs, thresholds, self.progress, count_warmup
        )

    def _optional_stages(self) -> Stages:
        outputs, settings = self.outputs, self.settings
        analytics = Analytics(outputs.analytics.current().read)

        def bind_report_job(
            job: Callable[..., Version], **options: object
        ) -> Callable[[], Version]:
            return partial(
                job, analytics, outputs, thresholds=settings.thresholds, **options
            )

        stages: Stages = {}
        if settings.reports:
            stages[outputs.churn_report] = bind_report_job(
                publish_churn_report, tier=settings.tier
            )
            stages[outputs.segment_matrix] = bind_report_job(publish_segment_matrix)
        if settings.charts:
            stages[outputs.charts] = bind_report_job(publish_chart_data)
        if settings.workbooks:
            stages[outputs.workbooks] = partial(publish_workbooks, outputs)
        return stages
