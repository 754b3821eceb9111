"""Access to the input tables and the intermediate DataFrames common to many queries."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from showtide.columns import USER
from showtide.concurrency import run_concurrently
from showtide.operators import (
    cleaning,
    embeddings,
    evaluation,
    matching,
    pooling,
    sessions,
)
from showtide.operators.interactions import build_interaction_matrix
from showtide.operators.tiles import spread
from showtide.plans import prepare
from showtide.plans.content import Content
from showtide.settings import EMBEDDING_DIM, Calendar
from showtide.sources.scratch import materialize, release
from showtide.sources.stages import Workspace
from showtide.sources.tables import PAST_SCHEDULES, read_table


class Dataset:
    """A data directory with one `<name>.parquet` per table. Instances share no state."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.calendar = Calendar()
        self.workspace = Workspace.temporary(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def views_of(self, log_name: str) -> DataFrame:
        """Return the cleaned views from the given view log."""
        return cleaning.clean_views(
            cleaning.parse_views(spread(self.table(log_name), USER, "start_time"))
        )

    def airings_of(self, *export_names: str) -> DataFrame:
        """Return the cleaned airings from the given schedule exports."""
        return cleaning.clean_airings(
            cleaning.parse_airings(read_table(self.spark, self.data_dir, *export_names))
        )

    def usable_embeddings(self, name: str) -> DataFrame:
        """Return the complete, non-zero vectors from a table of pretrained embeddings."""
        return embeddings.filter_valid_vectors(self.table(name), EMBEDDING_DIM)

    def staged(
        self, train: DataFrame | None = None, validation: DataFrame | None = None
    ) -> Workspace:
        """Write the given splits to their stages for downstream jobs and return the workspace."""
        stages = (self.workspace.train, train), (self.workspace.validation, validation)
        run_concurrently(
            self.spark,
            *(partial(stage.write, df) for stage, df in stages if df is not None)
        )
        return self.workspace

    def staged_splits(self) -> Workspace:
        """Stage both splits, matching the view log only once, and return the workspace."""
        matched = materialize(self.matched)
        week_ranges = self.calendar.train, self.calendar.validation
        self.staged(
            *(matched.filter(sessions.in_weeks(weeks)) for weeks in week_ranges)
        )
        release(matched)
        return self.workspace

    def staged_sessions(self) -> Workspace:
        """Stage the sessionized train and validation splits and return the workspace."""
        prepare.store_matches(self.workspace, self.views, self.airings)
        prepare.store_splits(self.workspace)
        return self.workspace

    @cached_property
    def views(self) -> DataFrame:
        """Cleaned views for all weeks."""
        return self.views_of("view_log")

    @cached_property
    def airings(self) -> DataFrame:
        """Cleaned airings for the weeks covered by the view log."""
        return self.airings_of(*PAST_SCHEDULES)

    @cached_property
    def matched(self) -> DataFrame:
        """Views matched to a show, for all weeks."""
        return matching.match_views(self.views, self.airings)

    @cached_property
    def train(self) -> DataFrame:
        """Training views, not sessionized because most models do not need sessions."""
        return self.matched.filter(sessions.in_weeks(self.calendar.train))

    @cached_property
    def validation(self) -> DataFrame:
        return self.matched.filter(sessions.in_weeks(self.calendar.validation))

    @cached_property
    def split_sessions(self) -> DataFrame:
        """Sessionized training and validation views."""
        matched = materialize(self.matched)
        sessionized = sessions.sessionize(matched)
        release(matched)
        return sessions.split_by_week(sessionized, self.calendar)

    @cached_property
    def train_sessions(self) -> DataFrame:
        return self.split_sessions.filter(sessions.in_weeks(self.calendar.train))

    @cached_property
    def matrix(self) -> DataFrame:
        """Materialized interaction matrix for the training weeks."""
        return materialize(build_interaction_matrix(self.train))

    @cached_property
    def truth(self) -> DataFrame:
        """Materialized ground truth: the user-show pairs watched in the validation weeks."""
        return evaluation.build_ground_truth(self.validation)

    @cached_property
    def feed(self) -> DataFrame:
        return self.table("candidate_feed")

    @cached_property
    def pool(self) -> DataFrame:
        """Candidate pool merged from the feed's per-source lists."""
        return pooling.pool_candidates(self.feed)

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table("show_catalog")

    @cached_property
    def content(self) -> Content:
        return Content(self.catalog, self.table("show_text_vectors"))

    @cached_property
    def content_with_embeddings(self) -> Content:
        return Content(
            self.catalog, self.table("show_text_vectors"), self.table("show_embeddings")
        )
