"""Hand-written landed match documents for tests; all values are made up."""

import json


def participant(puuid, name="N", tag="T1", champion=7, role="TOP", win=True, items=(0, 0, 0, 0, 0, 0, 0), **stats):
    p = {"puuid": puuid, "riotIdGameName": name, "riotIdTagline": tag, "championId": champion,
         "teamPosition": role, "goldEarned": 9000, "totalDamageDealtToChampions": 12000, "totalHeal": 300,
         "kills": 5, "deaths": 0, "assists": 2, "visionScore": 11, "win": win}
    p.update({f"item{j}": v for j, v in enumerate(items)})
    p.update(stats)
    return p


def match(game_id, participants, mode="CLASSIC", queue=420, created=1700000000000, duration=1800,
          platform="NA1", version="14.1"):
    return json.dumps({"info": {"gameId": game_id, "platformId": platform, "gameCreation": created,
                                "gameDuration": duration, "queueId": queue, "gameVersion": version,
                                "gameMode": mode, "participants": participants}})


def frame(spark, bodies, start=1):
    import datetime as dt
    rows = [(start + i, dt.datetime(2024, 1, 1) + dt.timedelta(hours=start + i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "doc_seq bigint, landed_at timestamp, body string")


def sample_docs():
    """Four documents in arrival order: a classic match, a masked one, an empty info, a null info."""
    first = match(1, [participant("a", "New", items=(1001, 0, 1001, 0, 0, 0, 1002))], queue=710,
                  created=1700000900000)
    second = match(2, [participant("a", "Old", champion=9999, role="", win=None, goldEarned=1,
                                   totalDamageDealtToChampions=1, totalHeal=1, kills=1, deaths=1, assists=1,
                                   visionScore=1, items=(9998, 0, 0, 0, 0, 0, 0))],
                   mode="STRAWBERRY", queue=1810, duration=600)
    return [first, second, '{"info":{}}', '{"info":null}']
