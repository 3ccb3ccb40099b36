"""Episodes of flagged rows, over made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from fleetlens.operators.episodes import episodes


@pytest.mark.parametrize("span", [1, 7, 60, 10_000])
def test_episodes_equal_plain_runs(spark, span):
    draw = random.Random(span)
    start = datetime(2025, 1, 7)
    rows = [(n, draw.choice([1, 1, 1, 2, 3]), start + timedelta(seconds=draw.randrange(300)), draw.random() < 0.6, draw.random() < 0.2)
            for n in range(400)]
    expected = []
    for unit, readings in groupby(sorted(rows, key=lambda r: (r[1], r[2], r[0])), key=lambda r: r[1]):
        runs = [list(run) for _, run in groupby(readings, key=lambda r: r[3])]
        for run, after in zip(runs, [*runs[1:], None]):
            if run[0][3]:
                expected.append((run[0][0], unit, run[0][2], run[-1][2], len(run), any(r[4] for r in run), after and after[0][2]))
    made = spark.createDataFrame(rows + rows[::5], "id long, unit long, time timestamp, bad boolean, hot boolean")
    found = episodes(made, "unit", "time", "id", "bad", ["hot"], span_seconds=span).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_no_rows_have_no_episodes(spark):
    assert not episodes(spark.createDataFrame([], "id long, unit long, time timestamp, bad boolean"), "unit", "time", "id", "bad", []).collect()
