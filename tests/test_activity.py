"""Influence scores against a direct solution of their equations."""

import numpy as np
import pytest

from chronolake.plans.activity import influence_scores, passed_on


def solved(n, follows):
    """The influences as the solution of a linear system."""
    passed = np.zeros((n, n))
    for follower, followed in follows:
        passed[followed, follower] = 1 / sum(a == follower for a, _ in follows)
    passed[:, passed.sum(axis=0) == 0] = 1 / n
    return np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))


RANDOM = np.random.default_rng(5)
GRAPHS = {
    "no follows": (4, []),
    "one chain": (12, [(i, i + 1) for i in range(11)]),
    "two follow each other": (5, [(0, 1), (1, 0), (2, 0)]),
    "hot account": (60, sorted({(int(a), int(b) if b < 40 else 0) for a, b in RANDOM.integers(1, 60, (300, 2)) if a != b})),
}


@pytest.mark.parametrize("name", GRAPHS)
def test_influence_solves_its_equations(spark, tmp_root, name):
    n, follows = GRAPHS[name]
    accounts = spark.range(n).withColumnRenamed("id", "account_id")
    rows = influence_scores(accounts, spark.createDataFrame(follows, "account_id bigint, followed_id bigint"), tmp_root).collect()
    got = np.array([influence for _, influence in sorted(map(tuple, rows))])
    assert got == pytest.approx(solved(n, follows), rel=1e-4)
    assert got.sum() == pytest.approx(1)


def test_scores_are_not_broadcast(spark):
    """Small here, scores grow with the accounts and pass on every hop."""
    follows = spark.createDataFrame([(1, 2, 0.85)], "account_id bigint, followed_id bigint, part double")
    scores = spark.createDataFrame([(1, 2.0)], "account_id bigint, score double")
    passed = passed_on(follows, scores)
    assert [tuple(r) for r in passed.collect()] == [(2, 1.7)]
    assert "Broadcast" not in passed._jdf.queryExecution().toString()
