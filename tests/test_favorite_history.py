import datetime
import itertools
import random

import pytest

from picturemill.operators.favorites import get_checkbox_events, build_favorite_history
from picturemill.operators.grouping import count_by, with_range_chunks
from picturemill.session import clone_session

SELECTIONS_SCHEMA = "event_id bigint, submitted_at timestamp_ntz, user_id bigint, image_path string, selected boolean"
N_CHUNKS = 16


@pytest.fixture(scope="module")
def events():
    """Return skewed events where most rows belong to one (user, image) key and share two timestamps.

    The hot key's runs of unchanged state range in length from one event to several chunks.
    """
    rng = random.Random(0)
    start = datetime.datetime(2024, 1, 1)
    run_lengths = [700, 900, 1, 1, 800, 2, *rng.choices([1, 2, 30], k=100)]
    states = [
        bool(index % 2)
        for index, length in enumerate(run_lengths)
        for _ in range(length)
    ]
    hot_key_events = [
        (start + datetime.timedelta(seconds=n > 1200), 5, "hot", state)
        for n, state in enumerate(states)
    ]
    other_events = [
        (
            start + datetime.timedelta(minutes=rng.randrange(500)),
            rng.randrange(9),
            rng.choice("az"),
            state,
        )
        for state in rng.choices([True, False, None], k=600)
    ]
    return [
        (event_id, *event)
        for event_id, event in enumerate(hot_key_events + other_events)
    ]


@pytest.fixture(scope="module")
def selections(spark, events):
    session = clone_session(spark, {"spark.sql.shuffle.partitions": str(N_CHUNKS)})
    return session.createDataFrame(
        random.Random(1).sample(events, len(events)) + events[::7], SELECTIONS_SCHEMA
    )


def compute_expected_intervals(events):
    sorted_events = sorted(
        (user, image, ts, event_id, bool(state))
        for event_id, ts, user, image, state in events
    )
    for key, key_events in itertools.groupby(sorted_events, lambda event: event[:2]):
        runs = [
            list(run)
            for _, run in itertools.groupby(key_events, lambda event: event[-1])
        ]
        selected_runs = [
            (run, next_run)
            for run, next_run in zip(runs, [*runs[1:], None])
            if run[0][-1]
        ]
        for interval_number, (run, next_run) in enumerate(selected_runs, 1):
            yield *key, interval_number, run[0][2], next_run and next_run[0][2], len(
                run
            )


def test_intervals_spanning_chunks_match_sequential_reference(selections, events):
    assert sorted(map(tuple, build_favorite_history(selections).collect())) == list(
        compute_expected_intervals(events)
    )


def test_hot_key_with_tied_timestamps_is_split_across_chunks(selections):
    chunked_df = with_range_chunks(
        get_checkbox_events(selections),
        ["user_id", "image_id", "submitted_at", "event_id"],
    )
    sizes = [
        row.n
        for row in count_by(chunked_df, ["image_id", "chunk"]).collect()
        if row.image_id == "hot"
    ]
    assert len(sizes) > N_CHUNKS / 2 and max(sizes) < 2 * selections.count() / N_CHUNKS
