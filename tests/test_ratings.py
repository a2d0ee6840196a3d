import collections
import math
import random

import numpy as np

from matchlake.plans import documents, ratings

from docs import frame, match, participant

DAY_MS = 86_400_000


def _facts(spark, bodies, parts=1):
    parsed = documents.parse_match_docs(frame(spark, bodies).repartition(parts))
    return documents.fact_rows(documents.winning_docs(documents.valid_docs(parsed)))


def _made_up_matches(seed, days=20, players=12):
    """(number, day, winners, losers); some days have several matches of one player, others none."""
    rng = random.Random(seed)
    out = []
    for n in range(60):
        people = rng.sample([f"p{i}" for i in range(players)], 6)
        out.append((n, rng.choice([d for d in range(days) if d % 5]), people[:3], people[3:rng.choice([4, 6])]))
    return out


def _body(n, day, winners, losers, **more):
    people = [participant(p, win=True) for p in winners] + [participant(p, win=False) for p in losers]
    return match(n, people, created=1_700_000_000_000 // DAY_MS * DAY_MS + day * DAY_MS + n * 1000, **more)


def _plain_elo(matches):
    rating, out = collections.defaultdict(lambda: 1500.0), {}
    for day in sorted({m[1] for m in matches}):
        change, played = collections.Counter(), collections.Counter()
        for _, d, winners, losers in matches:
            if d == day:
                mean = lambda team: sum(rating[p] for p in team) / len(team)
                expected = 1 / (1 + 10 ** ((mean(losers) - mean(winners)) / 400))
                for team, sign in ((winners, 1), (losers, -1)):
                    for p in team:
                        change[p] += sign * 32 * (1 - expected)
                        played[p] += 1
        for p in played:
            rating[p] += change[p]
            out[p, day] = (rating[p], played[p])
    return out


def test_ratings_equal_a_plain_version_in_any_landing_order(spark, monkeypatch):
    monkeypatch.setattr(ratings, "DAYS_BETWEEN_TABLES", 3)
    matches = _made_up_matches(2)
    bodies = [_body(*m) for m in matches]
    # Not rated: a masked mode, a match without winner, one without time; and a document that landed twice.
    bodies += [_body(900, 1, ["p1"], ["p2"], mode="STRAWBERRY"), _body(901, 1, [], ["p1", "p2"]),
               _body(902, 1, ["p1"], ["p2"]).replace('"gameCreation"', '"created"'), bodies[0]]
    want = _plain_elo(matches)
    for seed in (0, 1):
        random.Random(seed).shuffle(bodies)
        got = ratings.player_elo_ratings_by_day(_facts(spark, bodies, 3)).collect()
        first = 1_700_000_000_000 // DAY_MS
        rows = {(r.puuid, r.day.toordinal() - 719163 - first): (r.rating, r.matches) for r in got}
        assert len(got) == len(rows) and rows.keys() == want.keys()
        assert all(n == want[k][1] and math.isclose(v, want[k][0], abs_tol=1e-9) for k, (v, n) in rows.items())


def test_only_ratings_still_needed_are_carried_on(spark, scratch, monkeypatch):
    monkeypatch.setattr(ratings, "DAYS_BETWEEN_TABLES", 2)
    monkeypatch.setattr(ratings, "run_folder", lambda *_: str(scratch))
    # Players a and b meet every day; the others play once.
    bodies = [_body(n, n, ["a", f"x{n}"], ["b", f"y{n}"]) for n in range(6)]
    assert ratings.player_elo_ratings_by_day(_facts(spark, bodies)).count() == 24
    tables = sorted(scratch.glob("table-*"))
    assert len(tables) == 2
    for table in tables:
        assert sorted(r.puuid for r in spark.read.parquet(str(table)).collect()) == ["a", "b"]


def test_champion_effects_solve_the_whole_least_squares_problem(spark):
    rng = random.Random(4)
    bodies = []
    for n in range(80):
        people = [participant(f"p{rng.randrange(25)}x{k}", champion=rng.choice([1, 2, 3, 4, 9999, None]), win=rng.random() < 0.4)
                  for k in range(rng.randint(1, 4))]
        bodies.append(match(n, people))
    facts = _facts(spark, bodies)
    rows = [(r.puuid, r.championid, float(r.win)) for r in facts.filter("championid is not null").collect()]
    people, champions = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    # One column for every player and champion, and a row for each penalty.
    a = np.zeros((len(rows), len(people) + len(champions)))
    for i, (p, c, _) in enumerate(rows):
        a[i, people.index(p)] = a[i, len(people) + champions.index(c)] = 1
    won = np.array([r[2] for r in rows])
    base = won.mean()
    effects = np.linalg.solve(a.T @ a + 10 * np.eye(a.shape[1]), a.T @ (won - base))
    got = {r.championid: r for r in ratings.adjusted_champion_win_rates(facts).collect()}
    assert sorted(got) == champions
    for j, c in enumerate(champions):
        mine = [i for i, r in enumerate(rows) if r[1] == c]
        assert got[c].games == len(mine) and math.isclose(got[c].win_rate, won[mine].mean())
        assert math.isclose(got[c].adjusted_win_rate, base + effects[len(people) + j], abs_tol=1e-9)
        assert math.isclose(got[c].player_win_rate, base + np.mean([effects[people.index(rows[i][0])] for i in mine]), abs_tol=1e-9)
    assert ratings.adjusted_champion_win_rates(facts.limit(0)).count() == 0
