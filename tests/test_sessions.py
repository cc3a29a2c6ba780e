import random
from datetime import datetime, timedelta

import pytest

from curbline.operators.sessions import Sessionizer
from curbline.sources.local import inline_table
from tests.support import collect_sorted_rows

GAP = timedelta(hours=2)
SESSIONIZER = Sessionizer(["k"], "t", "item", GAP)


def random_events(seed):
    """Generate events before and after the Unix epoch, many spaced GAP +/- 1 microsecond apart."""
    rng = random.Random(seed)

    def random_timestamp():
        offset = timedelta(
            hours=rng.randrange(-12, 12), microseconds=rng.choice([-1, 0, 0, 1])
        )
        return datetime(1970, 1, 1) + offset

    return [
        (rng.randrange(60), random_timestamp(), rng.randrange(4)) for _ in range(800)
    ]


def sessionize_sequentially(events):
    sessions = []
    for key, event_time, item in sorted(events):
        if (
            not sessions
            or sessions[-1][0] != key
            or event_time - sessions[-1][1][-1] > GAP
        ):
            sessions.append((key, [], set()))
        sessions[-1][1].append(event_time)
        sessions[-1][2].add(item)
    return [(key, times[0], times[-1], len(items)) for key, times, items in sessions]


@pytest.fixture
def table(spark):
    return lambda events: inline_table(
        spark, events, "k int, t timestamp_ntz, item int"
    )


def test_sessions_match_sequential_reference(table):
    events = random_events(1)
    sessions_df = SESSIONIZER.sessions(SESSIONIZER.activity(table(events)))
    assert collect_sorted_rows(sessions_df) == sessionize_sequentially(events)


def test_incremental_activity_handles_late_and_duplicate_events(table):
    events = random_events(2)
    first_batch = events[:600]
    second_batch = events[550:]
    affected_keys = {(key, item) for key, _, item in second_batch}
    prior_events = [
        event for event in first_batch if (event[0], event[2]) in affected_keys
    ]

    delta_df = SESSIONIZER.added_activity(table(second_batch), table(prior_events))
    activity_df = SESSIONIZER.combined(
        SESSIONIZER.activity(table(first_batch)).unionByName(delta_df)
    )
    assert collect_sorted_rows(
        SESSIONIZER.sessions(activity_df)
    ) == sessionize_sequentially(events)
