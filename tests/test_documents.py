from matchlake.plans import documents

from docs import frame, match, participant, sample_docs


def _load(spark, bodies):
    parsed = documents.parse_match_docs(frame(spark, bodies))
    winners = documents.winning_docs(documents.valid_docs(parsed))
    return parsed, winners


def test_sample_documents(spark):
    parsed, winners = _load(spark, sample_docs())
    matches = sorted(tuple(r) for r in documents.match_rows(winners).collect())
    assert matches == [("NA1_1", 1700000900000, 1800.0, "710", "14.1"), ("NA1_2", 1700000000000, 600.0, "1810", "14.1")]
    facts = {r.participantid: tuple(r) for r in documents.participant_facts(winners).collect()}
    assert facts["aNA1_1"] == ("aNA1_1", "a", "NA1_1", 7, None, "TOP", 9000, 12000, 300, 5, 0, 2, 11, True)
    assert facts["aNA1_2"] == ("aNA1_2", "a", "NA1_2") + (None,) * 10 + (False,)
    items = sorted(tuple(r) for r in documents.participant_item_rows(winners).collect())
    assert items == [("aNA1_1", 1001, 0), ("aNA1_1", 1001, 2), ("aNA1_1", 1002, 6)]
    reasons = sorted(tuple(r) for r in documents.invalid_match_documents(parsed).collect())
    assert reasons == [(3, "no_info"), (4, "no_info")]


def test_reject_reasons_in_order(spark):
    bodies = [
        '{"info":{"gameId":1,"platformId":"NA1","gameCr',  # made-up truncated document
        '[1,2]',
        '{"info":"text"}',
        '{"info":{"platformId":"NA1","gameMode":"CLASSIC"}}',
        '{"info":{"gameId":"12","platformId":"NA1"}}',
        '{"info":{"gameId":12}}',
        match(5, [participant("a"), participant(None)]),
        match(6, []),
    ]
    parsed, winners = _load(spark, bodies)
    got = dict(tuple(r) for r in documents.invalid_match_documents(parsed).collect())
    assert got == {1: "unparsable", 2: "unparsable", 3: "no_info", 4: "no_game_id", 5: "no_game_id",
                   6: "no_platform_id", 7: "no_puuid"}
    assert [r.matchid for r in documents.match_rows(winners).collect()] == ["NA1_6"]


def test_null_slot_is_empty_and_repeated_puuid_keeps_last(spark):
    doc = match(9, [participant("a", "First", items=(1001, None, 0, 1001, 0, 0, 0)),
                    participant("a", "Second", champion=8, items=(0, 0, 0, 0, 0, 0, 2002))])
    _, winners = _load(spark, [doc])
    facts = documents.participant_facts(winners).collect()
    assert [(r.participantid, r.championid) for r in facts] == [("aNA1_9", 8)]
    items = sorted(tuple(r) for r in documents.participant_item_rows(winners).collect())
    assert items == [("aNA1_9", 2002, 6)]


def test_later_document_wins_and_wrong_types_read_as_null(spark):
    older = match(3, [participant("a")], duration=100)
    newer = match(3, [participant("a")], duration=200).replace('"gameCreation": 1700000000000',
                                                               '"gameCreation": "1700000000000"')
    _, winners = _load(spark, [older, newer, older.replace('"gameId": 3', '"gameId": 4')])
    rows = {r.matchid: r for r in documents.match_rows(winners).collect()}
    assert rows["NA1_3"].duration == 200.0 and rows["NA1_3"].match_time is None
    assert rows["NA1_4"].duration == 100.0


def test_only_standard_json_with_text_as_strings_counts(spark):
    bodies = [
        '{"info":{"foo":1}}',
        '{"info":{"gameId":null}}',
        '{"info":{"gameId":5,"platformId":5}}',
        '{"info":{"gameId":5,"platformId":{"a":1}}}',
        match(6, [participant(7)]),
        "{'info':{'gameId':7,'platformId':'NA1'}}",
        match(8, []) + " xx",
        match(9, [participant("a", role=3, name=4)], duration="NaN") + "\n",
        None,
        '{"info":{}}',
    ]
    parsed, winners = _load(spark, bodies)
    got = dict(tuple(r) for r in documents.invalid_match_documents(parsed).collect())
    assert got == {1: "no_game_id", 2: "no_game_id", 3: "no_platform_id", 4: "no_platform_id", 5: "no_puuid",
                   6: "unparsable", 7: "unparsable", 9: "unparsable", 10: "no_info"}
    assert [(r.matchid, r.duration) for r in documents.match_rows(winners).collect()] == [("NA1_9", None)]
    assert [r.participant_role for r in documents.participant_facts(winners).collect()] == [None]


def test_text_after_the_json_value_rejects_a_document(spark):
    good = match(1, [participant("a")])
    # Deliberately corrupted copies, made up for this test.
    bodies = [good + "}", good + " " + good, good + "," + good, good + "] x", good + " garbage}", good + " \n"]
    parsed, winners = _load(spark, bodies)
    assert sorted(tuple(r) for r in documents.invalid_match_documents(parsed).collect()) == [
        (i, "unparsable") for i in range(1, 6)]
    assert [r.matchid for r in documents.match_rows(winners).collect()] == ["NA1_1"]
