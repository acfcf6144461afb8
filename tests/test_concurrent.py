"""Independent actions run side by side; results come back by name and a failure is raised."""

import pytest

from vocabgraph.sources.concurrent import run_all


def test_results_by_name(spark):
    df = spark.range(100)
    got = run_all({f"t{k}": (lambda k=k: df.where(df.id % 3 == k).count()) for k in range(3)})
    assert got == {"t0": 34, "t1": 33, "t2": 33}


def test_a_failure_is_raised(spark):
    def boom():
        raise ValueError("made-up failure for the test")

    with pytest.raises(ValueError):
        run_all({"ok": lambda: spark.range(3).count(), "bad": boom})
