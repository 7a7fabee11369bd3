"""Exact medians when the first bracket misses, and when it holds too many values."""

import statistics

import pytest

from wattscope.functions import quantiles as Q


@pytest.mark.parametrize("first", [(900.0, 950.0), (0.0, 5.0), (0.0, 999.0)])
def test_brackets_move_and_narrow(spark, monkeypatch, first):
    values = [float(i * 7919 % 1000) for i in range(1000)]
    df = spark.createDataFrame([(v, 3.0 if i % 5 else v) for i, v in enumerate(values)], "a double, b double")
    brackets, calls = Q._brackets, []
    monkeypatch.setattr(Q, "_BRACKET_ROWS", 50)
    monkeypatch.setattr(Q, "_accuracy", lambda n: 100)

    def wrong_at_first(frame, ranges, n):
        calls.append(ranges)
        return {"a": first, "b": (3.0, 999.0)} if len(calls) == 1 else brackets(frame, ranges, n)

    monkeypatch.setattr(Q, "_brackets", wrong_at_first)
    assert Q.exact_medians(df, ["a", "b"]) == {"a": statistics.median(values), "b": 3.0}
    assert len(calls) > 1
