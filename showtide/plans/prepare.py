"""Build the matched, train and validation stages from raw CSV files."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from showtide.columns import MATCHED_COLUMNS
from showtide.concurrency import run_concurrently
from showtide.operators import cleaning, matching, sessions
from showtide.operators.ordering import create_local_table
from showtide.settings import COVERAGE_TARGET, Calendar
from showtide.sources import files
from showtide.sources.raw_csv import RawFiles, read_schedules, read_view_log
from showtide.sources.scratch import release
from showtide.sources.stages import Stage, Workspace

log = logging.getLogger(__name__)

_REPORT_SCHEMA = """raw_views long, clean_views long, airings long, matched_views long, coverage double, coverage_ok boolean,
    sessions long, train_views long, val_views long"""


class UnreadableTimeError(ValueError):
    """Raised in strict mode when a timestamp cannot be parsed."""


@dataclass(frozen=True)
class PreparationConfig:
    """Data preparation settings.

    `strict` fails on unparseable timestamps. `exact` considers every overlapping airing when matching a view.
    """

    strict: bool = False
    exact: bool = False
    min_view_seconds: int = cleaning.MIN_VIEW_SECONDS
    session_gap_seconds: int = sessions.SESSION_GAP_SECONDS
    calendar: Calendar = Calendar()


def prepare_data(
    raw: RawFiles,
    workspace: Workspace,
    settings: PreparationConfig = PreparationConfig(),
) -> DataFrame:
    """Load, match and split the data, and return a one-row report of stage row counts and match coverage.

    Reruns skip stages that were already completed with the same input files and settings.
    """
    load_tasks = [
        partial(load, raw, workspace, settings) for load in (load_views, load_airings)
    ]
    views, airings = run_concurrently(workspace.spark, *load_tasks)
    recipe = [
        workspace.views.version,
        workspace.airings.version,
        settings.min_view_seconds,
        settings.exact,
    ]
    if not workspace.matched.is_current(recipe):
        store_matches(workspace, views, airings, settings, recipe)
    store_splits(workspace, settings)

    match_stats = workspace.matched.facts
    train_stats = workspace.train.facts
    val_stats = workspace.validation.facts
    row_counts = (
        workspace.views.facts["rows"],
        match_stats["clean_views"],
        airings.count(),
        match_stats["rows"],
    )
    coverage = match_stats["coverage"], match_stats["coverage"] > COVERAGE_TARGET
    split_counts = train_stats["sessions"], train_stats["rows"], val_stats["rows"]
    return create_local_table(
        workspace.spark, [(*row_counts, *coverage, *split_counts)], _REPORT_SCHEMA
    )


def load_views(
    raw: RawFiles,
    workspace: Workspace,
    settings: PreparationConfig = PreparationConfig(),
) -> DataFrame:
    """Read the view log, quarantine unparseable rows and return the cleaned views."""
    spark, path = workspace.spark, raw.view_log_path
    parsed = cleaning.parse_views(read_view_log(spark, path, raw.multiline))
    recipe = files.fingerprint(spark, [path])
    stored = _store_and_quarantine(
        parsed, recipe, workspace.views, workspace.unreadable_views, settings.strict
    )
    return cleaning.clean_views(stored, settings.min_view_seconds)


def load_airings(
    raw: RawFiles,
    workspace: Workspace,
    settings: PreparationConfig = PreparationConfig(),
) -> DataFrame:
    """Read all schedule exports, quarantine unparseable rows and return the cleaned airings."""
    spark, paths = workspace.spark, raw.schedule_paths
    parsed = cleaning.parse_airings(read_schedules(spark, paths, raw.multiline))
    recipe = files.fingerprint(spark, paths)
    stored = _store_and_quarantine(
        parsed, recipe, workspace.airings, workspace.unreadable_airings, settings.strict
    )
    return cleaning.clean_airings(stored)


def store_matches(
    workspace: Workspace,
    views: DataFrame,
    airings: DataFrame,
    settings: PreparationConfig = PreparationConfig(),
    recipe: object = None,
) -> DataFrame:
    """Overwrite the matched stage and log the match coverage. Low coverage is a warning, not an error."""
    if settings.exact:
        get_clean_count, matched = views.count, matching.match_views_exact(
            views, airings
        ).select(*MATCHED_COLUMNS)
    else:
        labelled, get_clean_count = _observe_row_count(
            matching.label_views(views, matching.index_airings(airings))
        )
        matched = matching.filter_matched(labelled)
    matched, get_matched_count = _observe_row_count(matched)

    def collect_stats() -> dict:
        n_clean = get_clean_count()
        n_matched = get_matched_count()
        coverage = n_matched / n_clean if n_clean else 0.0
        level = logging.INFO if coverage > COVERAGE_TARGET else logging.WARNING
        log.log(
            level,
            "Matched %d of %d views: coverage %.3f, target %.2f",
            n_matched,
            n_clean,
            coverage,
            COVERAGE_TARGET,
        )
        return {"rows": n_matched, "clean_views": n_clean, "coverage": coverage}

    return workspace.matched.write(matched, recipe, collect_stats)


def store_splits(
    workspace: Workspace, settings: PreparationConfig = PreparationConfig()
) -> DataFrame:
    """Sessionize the matched stage, write the train and validation stages, and return their union."""
    calendar = settings.calendar
    recipe = [
        workspace.matched.version,
        settings.session_gap_seconds,
        calendar.train,
        calendar.validation,
    ]
    stages = {
        sessions.TRAIN: workspace.train,
        sessions.VALIDATION: workspace.validation,
    }
    stale_splits = [
        split for split, stage in stages.items() if not stage.is_current(recipe)
    ]
    if stale_splits:
        sessionized = sessions.build_sessions(
            workspace.matched.read(), settings.session_gap_seconds
        )
        writes = [
            partial(_store_split, sessionized, split, calendar, stages[split], recipe)
            for split in stale_splits
        ]
        run_concurrently(workspace.spark, *writes)
        release(sessionized.stored)
    train = workspace.train.facts
    validation = workspace.validation.facts
    log.info(
        "%d sessions, %d train views, %d validation views",
        train["sessions"],
        train["rows"],
        validation["rows"],
    )
    return workspace.train.read().unionByName(workspace.validation.read())


def _store_split(
    numbered: sessions.Sessions,
    split: str,
    calendar: Calendar,
    stage: Stage,
    recipe: object,
) -> None:
    df, get_count = _observe_row_count(
        sessions.split_by_week(numbered.views, calendar).filter(F.col("split") == split)
    )
    stage.write(df, recipe, lambda: {"rows": get_count(), "sessions": numbered.total})


def _store_and_quarantine(
    parsed: DataFrame, recipe: str, stage: Stage, quarantine: Stage, strict: bool
) -> DataFrame:
    """Store the parsed rows so the CSV is read only once, and copy unparseable rows to the quarantine stage."""
    if not stage.is_current(recipe):
        _write_with_row_count(stage, parsed, recipe)
    if not quarantine.is_current(stage.version):
        _write_with_row_count(
            quarantine, cleaning.filter_unreadable_rows(stage.read()), stage.version
        )
    n_quarantined = quarantine.facts["rows"]
    if n_quarantined and strict:
        raise UnreadableTimeError(
            f"{n_quarantined} rows have unreadable times; see {quarantine.path}"
        )
    log.info(
        "Set %d rows with unreadable times aside in %s", n_quarantined, quarantine.path
    )
    return stage.read()


def _write_with_row_count(stage: Stage, df: DataFrame, recipe: object) -> None:
    observed, get_count = _observe_row_count(df)
    stage.write(observed, recipe, lambda: {"rows": get_count()})


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed `df` and a row count getter to call after it is written. This avoids an extra scan."""
    observation = Observation()
    return (
        df.observe(observation, F.count("*").alias("rows")),
        lambda: observation.get["rows"],
    )
