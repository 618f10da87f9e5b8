import random
from itertools import groupby

import pytest

from tests.support import assert_same_rows, create_df
from tradeloom.operators import joins, timelines

RNG = random.Random(3)
RECORDS = [
    (key, time, RNG.choice(["a", "a", "a", "b", None]))
    for key, count in {"": 3, "hot": 300, "once": 1, "some": 40}.items()
    for time in sorted(RNG.sample(range(1000), count))
]


@pytest.fixture(params=["no hot key", "a hot key"])
def records(spark, like_a_cluster, request, monkeypatch):
    if request.param == "a hot key":
        monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
    return create_df(
        spark, "key string, since int, value string", RNG.sample(RECORDS, len(RECORDS))
    )


def test_new_version_starts_when_value_changes(records):
    expected = []
    for _, history in groupby(RECORDS, lambda record: record[0]):
        changes = [
            next(group) for _, group in groupby(history, lambda record: record[2])
        ]
        end_times = [change[1] for change in changes[1:]] + [None]
        expected += [
            (*change, version, end)
            for version, (change, end) in enumerate(zip(changes, end_times), 1)
        ]
    versions_df = timelines.versions(records, "key", "since", ["value"])
    assert_same_rows(
        versions_df.select("key", "since", "value", "version_no", "valid_to"), expected
    )


def test_as_of_join_handles_multiple_page_levels(spark, records, monkeypatch):
    monkeypatch.setattr(timelines, "PAGE_SIZE", 8)
    rows = [
        (key, time)
        for key in ("", "hot", "once", "some", "unknown", None)
        for time in (None, *range(-1, 1001))
    ]

    def lookup_as_of(key, time):
        matches = [
            record[1:]
            for record in RECORDS
            if record[0] == key and time is not None and record[1] <= time
        ]
        return matches[-1] if matches else (None, None)

    joined_df = timelines.as_of_join(
        create_df(spark, "key string, time int", rows * 2),
        records,
        "key",
        "time",
        "since",
    )
    assert_same_rows(joined_df, [(*row, *lookup_as_of(*row)) for row in rows * 2])
