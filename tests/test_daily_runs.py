"""Runs on stored tables that last, against a plain Python version of the same rules."""

import collections
import datetime as dt
import json

from matchlake import jobs
from matchlake.sources.store import TableStore

from docs import match, participant

UTC = dt.timezone.utc
DAY = dt.date(2026, 7, 1)


def _landing(spark, scratch, docs, listings, states, seeds):
    """Writes made-up landed tables: documents (landed on day n, body), listings (puuid, match number, day n)."""
    at = lambda n: dt.datetime(2026, 7, 1, 12, tzinfo=UTC) + dt.timedelta(days=n)
    tables = {
        "match_docs": ([(i, at(n), b) for i, (n, b) in enumerate(docs)], "doc_seq bigint, landed_at timestamp, body string"),
        "match_history": ([(p, f"NA1_{m}", at(n)) for p, m, n in listings], "puuid string, matchid string, listed_at timestamp"),
        "player_state": ([(p, p, "T", False, d) for p, d in states], "puuid string, gamename string, tagline string, "
                                                                     "track_history boolean, last_date_processed date"),
        "accounts": ([(p.upper(), "T", p) for p in seeds], "gamename string, tagline string, puuid string"),
        "seed_accounts": ([(p.upper(), "#T") for p in seeds], "gamename string, tagline string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(scratch / f"{name}.parquet"))
    return str(scratch)


def _plain(docs, listings, states, seeds, days):
    """The same runs with sets and dictionaries; histories here are shorter than a page."""
    processed, facts, stored, out = dict(states), set(), set(), []
    for n in range(days):
        day, seen = DAY + dt.timedelta(days=n), [b for at, b in docs if at < n]
        rosters = {}
        for body in seen:
            info = json.loads(body)["info"]
            if all(p["puuid"] for p in info["participants"]):
                rosters[info["gameId"]] = [p["puuid"] for p in info["participants"]]
        for step in ("backfill", "refresh"):
            before = len(processed)
            chosen = set(seeds) if step == "backfill" else {p for p, d in processed.items() if d is None or (day - d).days > 10}
            wanted = set()
            for p in chosen:
                mine = sorted({m for q, m, at in listings if q == p and at < n}, reverse=True)
                new = {m for m in mine[:20] if (p, m) not in facts}
                wanted |= new
            for m in wanted & set(rosters):
                stored.add(m)
                facts |= {(p, m) for p in rosters[m]}
                for p in rosters[m]:
                    processed.setdefault(p, None)
            for p in chosen:
                processed[p] = day
            out.append((day, step, len(chosen), len(wanted), len(wanted & set(rosters)), len(processed) - before, len(stored)))
    return out


def _sample():
    docs = [(-1, match(5, [participant("s"), participant("a")])), (-1, match(6, [participant("a"), participant("b")])),
            (-1, match(7, [participant("a"), participant(None)])), (0, match(8, [participant("b"), participant("c")])),
            (1, match(9, [participant("s"), participant("new")])), (1, match(5, [participant("s"), participant("a")], duration=7))]
    listings = [("s", 5, -1), ("s", 9, 0), ("a", 6, -1), ("a", 7, -1), ("a", 404, -1), ("b", 8, -1), ("c", 8, 0), ("new", 9, 1), ("a", 6, 0)]
    states = [("a", None), ("b", DAY - dt.timedelta(days=9)), ("old", DAY)]
    return docs, listings, states, ["s"]


def test_days_build_on_each_other(spark, scratch):
    root = _landing(spark, scratch / "in", *_sample())
    want = _plain(*_sample(), 3)
    days = [DAY + dt.timedelta(days=n) for n in range(3)]
    target = str(scratch / "tables")
    # Two calls on one place go on where the first stopped.
    got = jobs.consecutive_daily_runs(spark, root, days[:2], target).collect()
    got += jobs.consecutive_daily_runs(spark, root, days[2:], target).collect()
    assert [tuple(r) for r in got] == want
    store = jobs.TableStore(spark, target)
    state = {r.puuid: (r.track_history, r.last_date_processed) for r in store.read("players").collect()}
    assert state["s"] == (True, days[2]) and state["old"] == (False, DAY)
    assert collections.Counter(r.reason for r in store.read("rejects", "doc_seq bigint, reason string, body string").collect()) == {"no_puuid": 1}
