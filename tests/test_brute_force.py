"""Graph and frontier jobs against plain Python versions over the sf0.01 sample."""

import datetime as dt

import numpy as np
import pytest

from matchlake import jobs
from matchlake.plans.landing import Landing
from matchlake.session import as_of_date

import compare
from samples import data_dir


@pytest.fixture(scope="module")
def root():
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="module")
def incidence(spark, root):
    rows = Landing(spark, root).facts.select("puuid", "matchid").collect()
    by_match = {}
    for r in rows:
        by_match.setdefault(r.matchid, set()).add(r.puuid)
    return by_match


def _neighbours(by_match):
    nb = {}
    for members in by_match.values():
        for p in members:
            nb.setdefault(p, set()).update(members - {p})
    return nb


def test_components_match_union_find(spark, root, incidence):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in incidence.values():
        ms = sorted(members)
        for other in ms[1:]:
            a, b = find(ms[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for p in {p for ms in incidence.values() for p in ms}:
        groups.setdefault(find(p), []).append(p)
    want = {p: min(g) for g in groups.values() for p in g}
    got = {r.puuid: r.component for r in jobs.player_components(spark, root).collect()}
    assert got == want


def test_seed_distance_matches_bfs(spark, root, incidence):
    nb = _neighbours(incidence)
    state = Landing(spark, root).table("player_state").filter("track_history").collect()
    sources = sorted(r.puuid for r in state)
    best = {s: (0, s) for s in sources}
    frontier = list(sources)
    d = 0
    while frontier:
        d += 1
        nxt = {}
        for u in frontier:
            for v in nb.get(u, ()):
                if v in best:
                    continue
                cand = best[u][1]
                if v not in nxt or cand < nxt[v]:
                    nxt[v] = cand
        for v, s in nxt.items():
            best[v] = (d, s)
        frontier = list(nxt)
    got = {r.puuid: (r.hops, r.nearest) for r in jobs.seed_distance(spark, root).collect()}
    assert got == best


def test_influence_matches_power_iteration(spark, root, incidence):
    players = sorted({p for ms in incidence.values() for p in ms})
    idx = {p: i for i, p in enumerate(players)}
    n = len(players)
    rows, cols = [], []
    for members in incidence.values():
        ms = [idx[p] for p in members]
        for a in ms:
            for b in ms:
                if a != b:
                    rows.append(a)
                    cols.append(b)
    w = np.zeros((n, n))
    np.add.at(w, (rows, cols), 1.0)
    out = w.sum(axis=1)
    pr = np.full(n, 1.0 / n)
    for _ in range(1000):
        share = np.divide(pr, out, out=np.zeros(n), where=out > 0)
        nxt = (1 - 0.85) / n + 0.85 * (pr[out == 0].sum() / n + share @ w)
        done = np.abs(nxt - pr).max() < 1e-13
        pr = nxt
        if done:
            break
    got = {r.puuid: r.score for r in jobs.player_influence_rank(spark, root).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[p] - pr[idx[p]]) for p in players) < 1e-9


def test_frontier_matches_a_direct_simulation(spark, root):
    con = compare.duck(data_dir() / "sf0.01")
    from matchlake.plans import sqlfiles
    base = sqlfiles.statement("known_matches")
    known = {(p, m) for p, m in con.execute(base).fetchall()}
    state = con.execute("SELECT puuid, last_date_processed FROM player_state").fetchall()
    hist = con.execute("SELECT DISTINCT puuid, matchid FROM match_history").fetchall()
    facts_by_match = {}
    for p, m in known:
        facts_by_match.setdefault(m, set()).add(p)

    def key(m):
        part = m.split("_")[-1]
        return (0, -int(part), m) if part.isdigit() else (1, 0, m)

    lists = {}
    for p, m in hist:
        lists.setdefault(p, []).append(m)
    worklist = {}
    for p, ms in lists.items():
        top = sorted(ms, key=key)[:20]
        worklist[p] = [(m, r) for r, m in enumerate(top) if (p, m) not in known]
    stored = {p for p, _ in state}
    dates = dict(state)
    as_of = as_of_date(spark)

    def stale(p):
        return dates.get(p) is None or (as_of - dates[p]).days > 10

    picked, listed = set(), []
    for r in range(1, 51):
        pool = [p for p in set(dates) | stored if p not in picked and stale(p)]
        if not pool:
            break
        p = min(pool, key=lambda x: (dates.get(x) is not None, dates.get(x) or dt.date.min, x.encode()))
        picked.add(p)
        for m, rank in worklist.get(p, []):
            listed.append((r, p, m, rank))
            for q in facts_by_match.get(m, ()):
                if q not in stored:
                    stored.add(q)
                    dates[q] = None
        dates[p] = as_of
    got = sorted(tuple(x) for x in jobs.expand_player_frontier(spark, root).collect())
    assert got == sorted(listed)
