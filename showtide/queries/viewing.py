"""Viewing activity queries: view matching, sessionization, implicit feedback and popularity."""

from pyspark.sql import DataFrame, SparkSession

from showtide.operators import interactions, matching, popularity, sequences, sessions
from showtide.plans import candidates, prepare
from showtide.plans.updates import InteractionStore, MatchStore
from showtide.queries.dataset import PAST_SCHEDULES, Dataset
from showtide.sources.scratch import materialize


def match_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each view to the show airing at its start or end, store the matches and log the coverage."""
    data = Dataset(spark, data_dir)
    return prepare.store_matches(data.workspace, data.views, data.airings)


def match_views_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each view to the airing with the longest overlap, considering all overlapping airings."""
    data = Dataset(spark, data_dir)
    return matching.match_views_exact(data.views, data.airings)


def asof_airing_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the most recently started airing on each view's channel as of the view's start and end times."""
    data = Dataset(spark, data_dir)
    return matching.lookup_boundary_airings(
        data.views, matching.index_airings(data.airings)
    )


def view_airing_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each view to all overlapping airings, with the overlap in seconds."""
    data = Dataset(spark, data_dir)
    return matching.join_overlapping_airings(data.views, data.airings)


def coverage_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match coverage by channel and flag channels with a missing schedule."""
    data = Dataset(spark, data_dir)
    return matching.channel_coverage(data.views, data.airings)


def rematch_after_schedule_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the matches for the first export, ingest the second, and return the views whose show changed."""
    data = Dataset(spark, data_dir)
    first_export, second_export = PAST_SCHEDULES
    views = materialize(data.views)
    known_airings = data.airings_of(first_export)
    store = MatchStore(data.workspace)
    store.build(first_export, views, known_airings)
    return store.take_in(
        second_export, views, known_airings, data.airings_of(second_export)
    )


def sessionize_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the matched views and store the train and validation splits."""
    data = Dataset(spark, data_dir)
    prepare.store_matches(data.workspace, data.views, data.airings)
    return prepare.store_splits(data.workspace)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's time span, size and watch time."""
    return sessions.summarize_sessions(Dataset(spark, data_dir).split_sessions)


def weekly_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewers and sessions per show and week, as a cheap sanity check on the prepared data."""
    return sessions.weekly_reach(Dataset(spark, data_dir).split_sessions)


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-show implicit feedback matrix from the training weeks."""
    return interactions.build_interaction_matrix(Dataset(spark, data_dir).train)


def merge_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the interactions from the training weeks, then upsert each validation week in order."""
    data = Dataset(spark, data_dir)
    views = materialize(data.matched)
    store = InteractionStore(data.workspace)
    store.upsert("train weeks", views.filter(sessions.in_weeks(data.calendar.train)))
    first_week, last_week = data.calendar.validation
    for week in range(first_week, last_week + 1):
        store.upsert(f"week {week}", views.filter(sessions.in_weeks((week, week))))
    store.merge()
    return store.read()


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shows each user watched in the training weeks, in chronological order."""
    return sequences.user_histories(materialize(Dataset(spark, data_dir).train))


def id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the user and show IDs from the training weeks to dense indices."""
    return interactions.build_id_dictionaries(
        materialize(Dataset(spark, data_dir).train)
    )


def toppop_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all shows by time-decayed, duration-weighted popularity."""
    data = Dataset(spark, data_dir)
    return candidates.store_popularity(data.staged(train=data.train))


def top_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most popular shows for short, medium and long decay periods."""
    return popularity.top_shows(materialize(Dataset(spark, data_dir).train))
