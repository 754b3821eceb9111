"""Synthetic test data for a small TV service. All names, IDs and corrupted values are fictional.

Users, shows and channels each belong to one of three preference groups, and users mostly watch channels in their own
group, so models have a signal to learn. A few popular shows air repeatedly. Every table includes edge-case rows.
"""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from showtide.settings import EMBEDDING_DIM, TEXT_DIM
from showtide.sources.tables import COLUMNS

NUM_PREFERENCE_GROUPS = 3
SHOWS = [2**40 + 7 * index for index in range(180)]
POPULAR_SHOWS = SHOWS[21:36]
CHANNELS = list(range(1, 7))

# One user ID collides with a show ID, and two are the int64 minimum and maximum.
USERS = [SHOWS[0], -(2**63), 2**63 - 1, *(2**45 + 11 * index for index in range(297))]
WATCHES_EVERYTHING = 1
TWINS = (2, 3)
WITHOUT_VIEWS = 4
UNKNOWN_SHOW = 99

SLOT = timedelta(minutes=30)
SLOTS_PER_EVENING = 14
GENRES = [
    ("Drama", "Romance", "Crime"),
    ("Comédie", "Family", "Cartoon"),
    ("Спорт", "News", "Talk"),
]
WORDS = [
    ("night", "heart", "secret", "city"),
    ("happy", "little", "école", "zoo"),
    ("кубок", "live", "final", "2020"),
]

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}


def write_tables(output_dir: Path, empty: bool = False) -> str:
    """Write all input tables as Parquet. If `empty` is set, write only the schemas."""
    rng = np.random.default_rng(7)
    centroids = rng.normal(0, 0.2, (NUM_PREFERENCE_GROUPS, EMBEDDING_DIM))
    tables = {
        "view_log": _make_view_log(rng),
        "schedule_11_20": _make_schedule(range(11, 22)),
        "schedule_21_30": _make_schedule(range(21, 31)),
        "schedule_31_42": _make_schedule(range(31, 34)),
        "show_catalog": _make_catalog(rng),
        "show_text_vectors": _make_vectors(
            SHOWS, rng.normal(0, 0.2, (NUM_PREFERENCE_GROUPS, TEXT_DIM)), rng
        ),
        "show_embeddings": _make_vectors(SHOWS, centroids, rng),
        "user_embeddings": _make_vectors(
            [*USERS, WITHOUT_VIEWS, WATCHES_EVERYTHING], centroids, rng
        ),
        "candidate_feed": _make_feed(rng),
        "target_users": [(user,) for user in (*USERS[:-20], *TWINS, WITHOUT_VIEWS)],
        "view_log_31_42": _make_view_log(rng, range(30, 34), weeks_watched=2),
    }
    for name, rows in tables.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[data_type]
                for column, data_type in COLUMNS[name].items()
            }
        )
        records = [] if empty else [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _slot_start(week: int, slot: int) -> datetime:
    return (
        datetime.fromisocalendar(2020, week, 1 + week % 7)
        + timedelta(hours=16)
        + slot * SLOT
    )


def _get_scheduled_show(channel: int, week: int, slot: int) -> int:
    """Return the show for a slot. Each channel airs two popular shows, then cycles through its group's shows."""
    group_shows = (POPULAR_SHOWS if slot < 2 else SHOWS)[
        channel % NUM_PREFERENCE_GROUPS :: NUM_PREFERENCE_GROUPS
    ]
    return group_shows[
        (week * (SLOTS_PER_EVENING - 2) + slot + 9 * channel) % len(group_shows)
    ]


def _format_timestamp(ts: datetime) -> str:
    return (
        f"{ts:%d.%m.%Y %H:%M:%S}"
        if (ts.second + ts.hour) % 2
        else f"{ts:%Y-%m-%d %H:%M:%S}"
    )


def _make_schedule(weeks: range) -> list[tuple]:
    rows = [
        (
            channel,
            _get_scheduled_show(channel, week, slot),
            _format_timestamp(_slot_start(week, slot)),
            SLOT.seconds,
        )
        for channel in CHANNELS
        for week in weeks
        for slot in range(SLOTS_PER_EVENING)
    ]
    occupied_slot, free_slot = (
        _format_timestamp(_slot_start(weeks[0], slot))
        for slot in (3, SLOTS_PER_EVENING)
    )
    return rows + [
        rows[0],
        (1, UNKNOWN_SHOW, occupied_slot, 3 * 86_400),
        (2, SHOWS[1], occupied_slot, SLOT.seconds),
        (3, 0, occupied_slot, 7_200),
        (4, SHOWS[2], free_slot, 0),
        (5, SHOWS[3], free_slot, -600),
        (6, SHOWS[4], "1970-01-01 00:00:00", 600),
        (None, SHOWS[5], occupied_slot, 600),
        (1, None, occupied_slot, 600),
        (1, SHOWS[6], None, 600),
        (1, SHOWS[7], "30.02.2020 10:00:00", 600),
        (1, SHOWS[8], occupied_slot, None),
    ]


def _make_view_row(
    user: int | None, channel: int | None, start: datetime, seconds: int
) -> tuple:
    return (
        user,
        channel,
        _format_timestamp(start),
        _format_timestamp(start + timedelta(seconds=seconds)),
        seconds,
    )


def _make_view_log(
    rng: np.random.Generator, weeks: range = range(11, 31), weeks_watched: int = 13
) -> list[tuple]:
    rows = []
    for index, user in enumerate(USERS):
        for week in rng.choice(weeks, weeks_watched, replace=False).tolist():
            preferred_channels = [
                channel
                for channel in CHANNELS
                if channel % NUM_PREFERENCE_GROUPS == index % NUM_PREFERENCE_GROUPS
            ]
            channel = int(
                rng.choice(preferred_channels if rng.random() < 0.92 else CHANNELS)
            )
            first_slot = (
                0 if rng.random() < 0.4 else int(rng.integers(SLOTS_PER_EVENING - 3))
            )
            for slot in range(first_slot, first_slot + int(rng.integers(1, 5))):
                start = _slot_start(week, slot) + timedelta(
                    seconds=int(rng.integers(600))
                )
                rows.append(
                    _make_view_row(user, channel, start, int(rng.integers(100, 2_400)))
                )
    slot_starts = [
        _slot_start(week, slot)
        for week in range(11, 17)
        for slot in range(SLOTS_PER_EVENING)
    ]
    rows += [
        _make_view_row(WATCHES_EVERYTHING, channel, start, 900)
        for channel in CHANNELS
        for start in slot_starts
    ]
    rows += [
        _make_view_row(user_id, 1, start, 900)
        for user_id in TWINS
        for start in slot_starts[20:25]
    ]

    user, start = USERS[5], _slot_start(12, 2)
    start_str = _format_timestamp(start)
    rows += [
        *rows[:40],
        _make_view_row(None, 1, start, 600),
        _make_view_row(user, None, start, 600),
        _make_view_row(user, 77, start, 600),
        _make_view_row(user, 1, start, 9 * 86_400),
        _make_view_row(user, 1, start - timedelta(weeks=3), 600),
        (user, 1, f"  {start_str} ", _format_timestamp(start + SLOT), 2**40),
        (user, 1, start_str, _format_timestamp(start - SLOT), 600),
        (user, 1, start_str, _format_timestamp(start + SLOT), -5),
        (user, 1, start_str, start_str, None),
        (user, 1, None, start_str, 600),
        (user, 1, "", start_str, 600),
        (user, 1, start_str, 'soon, "maybe"', 600),
        (user, 1, "2020-03-17T17:00:00", start_str, 600),
    ]
    return [rows[index] for index in rng.permutation(len(rows))]


def _make_catalog(rng: np.random.Generator) -> list[tuple]:
    rows = []
    for index, show in enumerate(SHOWS[:-5]):
        group = index % NUM_PREFERENCE_GROUPS
        people = [
            f"Person {group}-{person}" for person in rng.choice(20, 4, replace=False)
        ]
        genres = rng.choice(GENRES[group], 2, replace=False, p=[0.8, 0.1, 0.1]).tolist()
        rows.append(
            (
                show,
                " ".join(rng.choice(WORDS[group], 3)),
                people[:3],
                people[3],
                genres,
                f"kind {index % 4}",
            )
        )
    return rows + [
        (SHOWS[-5], *rows[1][1:]),
        (SHOWS[-4], None, None, None, None, None),
        (SHOWS[-3], "", [], " ", [], ""),
        (
            SHOWS[-2],
            "L'École: 2 - ДВА",
            [" person 0-1", None, "", "PERSON 0-1"],
            "Person 0-1",
            [None, " DRAMA "],
            "X",
        ),
        (5, "never aired", ["Person 1-1"], None, ["Family", "family"], None),
    ]


def _make_vectors(
    ids: list[int], centroids: np.ndarray, rng: np.random.Generator
) -> list[tuple]:
    dim = centroids.shape[1]
    vectors = [
        (centroids[index % NUM_PREFERENCE_GROUPS] + rng.normal(0, 0.15, dim)).tolist()
        for index in range(len(ids))
    ]
    invalid_vectors = [
        None,
        [],
        [1.0] * (dim - 1),
        [0.0] * dim,
        [float("nan")] * dim,
        [float("inf")] * dim,
        [None] * dim,
    ]
    vectors[10:18] = [*invalid_vectors, vectors[2]]
    return list(zip(ids, vectors))


def _make_feed(rng: np.random.Generator) -> list[tuple]:
    rows = []
    for index, user in enumerate(USERS[:-10]):
        for source, signal_strength in {
            "cf": 4.0,
            "session": 2.0,
            "content": 1.5,
            "graph": 1.0,
            "deep": 0.2,
        }.items():
            affinity = 1.0 * (
                np.arange(len(SHOWS)) % NUM_PREFERENCE_GROUPS
                == index % NUM_PREFERENCE_GROUPS
            ) + np.isin(SHOWS, POPULAR_SHOWS)
            scores = np.round(signal_strength * affinity + rng.normal(0, 2, len(SHOWS)))
            top_indices = np.argsort(-scores)[: 130 if index == 0 else rng.integers(16)]
            rows += [
                (user, SHOWS[i], 2 * position + 1, scores[i], source)
                for position, i in enumerate(top_indices)
            ]
    return rows + [
        rows[0],
        (*rows[1][:2], 500, 1e6, "cf"),
        (USERS[1], UNKNOWN_SHOW, 1, None, "cf"),
        (USERS[2], SHOWS[0], 1, float("nan"), "CF"),
        (USERS[2], SHOWS[1], 1, float("inf"), "CF"),
        (WITHOUT_VIEWS, SHOWS[-4], 3, None, "deep"),
        (WITHOUT_VIEWS, UNKNOWN_SHOW, 3, None, "deep"),
    ]
