"""Test timestamp parsing and raw row filtering. The malformed strings are synthetic."""

from datetime import datetime

from showtide.functions.times import parse_time
from showtide.operators import cleaning
from showtide.operators.ordering import create_local_table
from showtide.sources.tables import SCHEDULE_SCHEMA, VIEW_LOG_SCHEMA, to_ddl
from tests.support.comparison import to_tuples
from tests.support.rows import at

VALID_TIMESTAMPS = {
    "03.04.2020 10:00:00": at("10:00"),
    "2020-04-03 10:00:00": at("10:00"),
    "  2020-04-03 10:00:00 ": at("10:00"),
    "29.02.2020 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
    # This time falls in a daylight saving gap in the session time zone.
    "29.03.2020 02:30:00": datetime(2020, 3, 29, 2, 30),
    "0001-01-01 00:00:00": datetime.min,
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "04.13.2020 10:00:00",
    "29.02.2021 10:00:00",
    "2020-04-03 24:00:00",
    "2020-04-03 10:00:60",
    "2020-04-03",
    "2020-4-3 10:00:00",
    "2020-04-03T10:00:00",
    "2020-04-03 10:00:00.5",
    "2020-04-03 10:00:00\n",
    "03-04-2020 10:00:00",
    "0000-01-01 00:00:00",
    'later, "perhaps"',
]


def test_parses_only_valid_timestamps_in_supported_formats(spark):
    texts_df = create_local_table(
        spark,
        [(text,) for text in (*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS)],
        "text string",
    )
    assert dict(
        to_tuples(texts_df.select("text", parse_time("text")))
    ) == VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)


def test_filters_views_by_logged_duration(spark):
    early = "2020-04-03 10:00:00"
    late = "03.04.2020 12:00:00"
    rows = [
        (1, 1, early, late, 179),
        (2, 1, early, early, 180),
        (3, 1, early, late, None),
        (4, 1, late, early, 600),
    ]
    rows += [(5, 1, early, "junk", 600), (None, None, early, late, 600), rows[1]]
    parsed_df = cleaning.parse_views(
        create_local_table(spark, rows, to_ddl(VIEW_LOG_SCHEMA))
    )
    assert to_tuples(cleaning.clean_views(parsed_df), "user_id") == [
        (2,),
        (4,),
        (None,),
        (2,),
    ]
    assert to_tuples(cleaning.filter_unreadable_rows(parsed_df), "unreadable") == [
        ({"start_time": early, "stop_time": "junk"},)
    ]


def test_computes_airing_end_times_and_drops_filler(spark):
    start = "2020-04-03 10:00:00"
    rows = [
        (1, 7, start, 1800),
        (1, 8, start, -60),
        (1, 0, start, 60),
        (1, None, start, 60),
        (None, 7, start, 60),
    ]
    raw_df = create_local_table(
        spark, [*rows, (1, 7, start, None), (1, 7, "", 60)], to_ddl(SCHEDULE_SCHEMA)
    )
    airings_df = cleaning.clean_airings(cleaning.parse_airings(raw_df))
    assert to_tuples(airings_df, "tv_show_id", "prog_end") == [
        (7, at("10:30")),
        (8, at("09:59")),
    ]


def test_extreme_duration_does_not_overflow(spark):
    raw_df = create_local_table(
        spark, [(1, 7, "2020-04-03 10:00:00", 2**63 - 1)], to_ddl(SCHEDULE_SCHEMA)
    )
    assert cleaning.parse_airings(raw_df).filter("prog_end > start_time").count() == 1
