"""Input table schemas. Source files may order their columns differently or contain extra columns."""

from pyspark.sql import DataFrame, SparkSession

from showtide.sources import files

# "duraton" is intentional: the column is misspelled in the source log.
VIEW_LOG_SCHEMA = {
    "user_id": "long",
    "vsetv_id": "long",
    "start_time": "string",
    "stop_time": "string",
    "duraton": "long",
}
SCHEDULE_SCHEMA = {
    "channel_id": "long",
    "tv_show_id": "long",
    "start_time": "string",
    "duration": "long",
}

PAST_SCHEDULES = ("schedule_11_20", "schedule_21_30")
UPCOMING_SCHEDULE = "schedule_31_42"
TEST_LOG = "view_log_31_42"

COLUMNS = {
    **dict.fromkeys(("view_log", TEST_LOG), VIEW_LOG_SCHEMA),
    **dict.fromkeys((*PAST_SCHEDULES, UPCOMING_SCHEDULE), SCHEDULE_SCHEMA),
    "show_catalog": {
        "tv_show_id": "long",
        "title": "string",
        "actors": "array<string>",
        "director": "string",
        "genres": "array<string>",
        "category": "string",
    },
    "show_text_vectors": {"tv_show_id": "long", "vec": "array<float>"},
    "show_embeddings": {"tv_show_id": "long", "vec": "array<float>"},
    "user_embeddings": {"user_id": "long", "vec": "array<float>"},
    "candidate_feed": {
        "user_id": "long",
        "tv_show_id": "long",
        "rank": "int",
        "score": "double",
        "source": "string",
    },
    "target_users": {"user_id": "long"},
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}"
        for name, data_type in columns.items()
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, *other_names: str
) -> DataFrame:
    """Read `<name>.parquet` and any `other_names` from `data_dir` as one DataFrame with the schema of `name`."""
    paths = [
        files.join_path(data_dir, f"{table}.parquet") for table in (name, *other_names)
    ]
    return spark.read.schema(to_ddl(COLUMNS[name])).parquet(*paths)
