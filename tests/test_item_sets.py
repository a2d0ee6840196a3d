import collections
import itertools

from matchlake.plans import documents
from matchlake.plans.itemsets import champion_item_sets
from matchlake.plans.landing import Landing

from docs import frame, match, participant
from samples import data_dir


def _brute_force(slots, min_games, min_share):
    games, won, every = collections.Counter(), collections.Counter(), collections.Counter()
    for row in slots.filter("championid is not null").collect():
        items = sorted({i for i in row.slots if i})
        every[row.championid] += 1
        for size in range(2, len(items) + 1):
            for held in itertools.combinations(items, size):
                games[row.championid, held] += 1
                won[row.championid, held] += row.win
    return {(c, "-".join(map(str, s))): (n, n / every[c], won[c, s] / n) for (c, s), n in games.items()
            if n >= min_games and n / every[c] >= min_share}


def _rows(df):
    return {(r.championid, r["items"]): (r.games, r.share, r.win_rate) for r in df.collect()}


def test_equal_to_all_subsets_of_the_sample(spark):
    slots = documents.item_slots(Landing(spark, str(data_dir() / "sf0.01")).winners)
    want = _brute_force(slots, 10, 0.01)
    assert want and _rows(champion_item_sets(slots)) == want
    # Rare sets reach sizes that frequent ones do not.
    small = slots.filter("championid % 10 = 3")
    want = _brute_force(small, 2, 0.001)
    assert max(k[1].count("-") for k in want) >= 3 and _rows(champion_item_sets(small, 2, 0.001)) == want


def test_sets_of_every_size_and_no_facts(spark):
    full = (1, 2, 3, 4, 5, 6, 9)
    people = [participant("a", items=full), participant("b", items=full, win=False), participant("c", items=(1, 1, 2, 0, 0, 0, None))]
    parsed = documents.parse_match_docs(frame(spark, [match(1, people)]))
    slots = documents.item_slots(documents.winning_docs(documents.valid_docs(parsed)))
    got = _rows(champion_item_sets(slots, 2, 0.5))
    assert got == _brute_force(slots, 2, 0.5) and got[7, "1-2-3-4-5-6-9"] == (2, 2 / 3, 0.5)
    assert champion_item_sets(slots.limit(0)).count() == 0
