"""Organisation scores against the exact solution of the walk."""

from __future__ import annotations

import random

import numpy as np
import pytest

from grantlake.plans import network


def _exact(pairs: set[tuple[int, int]], follow: float = 0.85) -> dict[int, float]:
    groups, members = (sorted({p[i] for p in pairs}) for i in (0, 1))
    held = np.zeros((len(groups), len(members)))
    for g, m in pairs:
        held[groups.index(g), members.index(m)] = 1
    step = (held / held.sum(0)).T @ (held / held.sum(1, keepdims=True))  # from a row's member to a column's
    n = len(members)
    scores = np.linalg.solve(np.eye(n) - follow * step.T, np.full(n, (1 - follow) / n))
    return dict(zip(members, scores))


def test_scores_are_exact(spark):
    pick = random.Random(3)
    # Made up: one member in most groups, one large group, groups apart from the rest, repeated rows.
    pairs = [(g, pick.randint(1, 150)) for g in range(120) for _ in range(pick.randint(1, 5))]
    pairs += [(g, 0) for g in range(100)] + [(500, m) for m in range(60)] + [(600, 900), (601, 901), (601, 902)]
    rows = spark.createDataFrame(pairs * 2 + [(None, 1), (1, None)], "project int, org int")
    found = {r["org"]: r for r in network.walk_scores(rows, "project", "org").collect()}
    exact = _exact(set(pairs))
    assert found.keys() == exact.keys()
    assert all(abs(found[m]["score"] / s - 1) < 1e-4 for m, s in exact.items())
    assert found[900]["score"] == pytest.approx(1 / len(exact), rel=1e-4) and found[0]["groups"] == len({g for g, m in pairs if m == 0})


def test_no_memberships(spark):
    assert network.walk_scores(spark.createDataFrame([], "project int, org int"), "project", "org").count() == 0


def test_ranks_of_landed_organisations(spark, odd_dir):
    found = network.organisation_network_rank(spark, odd_dir).collect()
    assert len({r["organisationID"] for r in found}) == len(found)
    assert sum(r["score"] for r in found) == pytest.approx(1, rel=1e-4)


def test_few_steps_when_well_connected(spark, monkeypatch):
    pick, kept = random.Random(5), []
    # Made up: every project has members from everywhere, so that little is left to correct after a few steps.
    pairs = {(g, m) for g in range(300) for m in pick.sample(range(200), 12)}
    monkeypatch.setattr(network, "stored", lambda df, name, store=network.stored: kept.append(name) or store(df, name))
    found = {r["org"]: r["score"] for r in network.walk_scores(spark.createDataFrame(list(pairs), "project int, org int"), "project", "org").collect()}
    assert all(abs(found[m] / s - 1) < 1e-4 for m, s in _exact(pairs).items())
    assert kept.count("network-scores") <= 7
