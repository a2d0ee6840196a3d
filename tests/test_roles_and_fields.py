import collections
import datetime as dt
import itertools
import json
import math

from matchlake.plans import documents, profile, roles
from matchlake.plans.landing import Landing

from docs import frame, match, participant
from samples import data_dir


def test_missing_roles_of_the_sample_equal_trying_all_ways(spark):
    winners = Landing(spark, str(data_dir() / "sf0.01")).winners.filter("game_mode = 'CLASSIC'")
    facts = documents.participant_facts(winners).checkpoint()
    rows = facts.collect()
    given = collections.Counter((r.championid, r.participant_role) for r in rows if r.championid is not None)
    teams = collections.defaultdict(list)
    for r in rows:
        teams[r.matchid, r.win].append(r)
    want = {}
    for team in teams.values():
        free = sorted(set(roles.ROLES) - {r.participant_role for r in team})
        missing = sorted((r for r in team if r.participant_role not in roles.ROLES), key=lambda r: r.puuid)
        ways = [(-math.prod(given[r.championid, role] + 1 for r, role in zip(missing, way)), way)
                for way in itertools.permutations(free, len(missing))]
        best = min(ways)[1] if ways else [None] * len(missing)
        want |= {r.participantid: role for r, role in zip(missing, best)}
    got = [tuple(r) for r in roles.infer_missing_roles(facts).collect()]
    assert len(got) == len(want) > 50 and dict(got) == want


def test_more_missing_than_open_roles_gives_nulls(spark):
    people = [participant(f"p{i}", role="", champion=None) for i in range(6)] + [participant("q", role="TOP", win=False)]
    people += [participant("r", role="mid", win=False), participant("s", role=None, win=False)]
    parsed = documents.parse_match_docs(frame(spark, [match(1, people)]))
    facts = documents.participant_facts(documents.winning_docs(documents.valid_docs(parsed)))
    got = {r.participantid[0]: r.role for r in roles.infer_missing_roles(facts).collect()}
    assert got == {"p": None, "r": "BOTTOM", "s": "JUNGLE"}


def test_every_field_is_profiled(spark):
    # Made-up documents, odd on purpose.
    one = {"info": {"gameVersion": "15.3.1", "participants": [{"kills": 1, "Kills": None}, {"kills": "x"}], "new": [[1], []]}, "a.b": True}
    bodies = [json.dumps(one), '{"info":{"gameVersion":7,"gameVersion":8}}', '{"info":null}', "{}", "[1]", json.dumps(one) + "}"]
    docs = frame(spark, bodies).unionByName(frame(spark, bodies[:1]))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in profile.document_field_profile(docs).collect()}
    p = "info.participants"
    assert got == {
        ("15.3", "info", "object"): (1, 1), ("15.3", "a.b", "boolean"): (1, 1), ("15.3", "info.gameVersion", "string"): (1, 1),
        ("15.3", p, "array"): (1, 1), ("15.3", p + "[]", "object"): (1, 2), ("15.3", p + "[].kills", "number"): (1, 1),
        ("15.3", p + "[].kills", "string"): (1, 1), ("15.3", p + "[].Kills", "null"): (1, 1), ("15.3", "info.new", "array"): (1, 1),
        ("15.3", "info.new[]", "array"): (1, 2), ("15.3", "info.new[][]", "number"): (1, 1),
        (None, "info", "object"): (1, 1), (None, "info.gameVersion", "number"): (1, 2), (None, "info", "null"): (1, 1)}
    assert profile.document_field_profile(frame(spark, ["x"])).count() == 0


def test_profile_shuffles_no_text_of_documents_that_landed_once(spark):
    docs = frame(spark, [match(1, [participant("a")]), match(2, [participant("b")])])
    got = profile.document_field_profile(docs.unionByName(docs.filter("doc_seq = 1")))
    assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
    assert {r.documents for r in got.filter("path = 'info'").collect()} == {2}
