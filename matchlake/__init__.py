"""matchlake: a Spark warehouse for multiplayer match telemetry.

Landed JSON match responses and game catalogs become a nine-table star schema
(players, matches, match_participants, participant_items, champions,
champion_tags, items, item_tags, queue_ids). Jobs keep those tables current with
keyed merges, pick the players and matches that still need loading, check key
and width constraints, and compute player, champion and match analytics, in
batch or with Structured Streaming.
"""

__all__ = ["session", "schemas"]
