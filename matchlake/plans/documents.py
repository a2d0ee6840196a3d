"""From landed match responses to the four match tables.

One ``from_json`` pass parses each body into the declared fields only and tells
whether it is a JSON object. Validity, the match id and the winning document per
match are decided on the parsed rows; only rejected documents carry their JSON
text through a shuffle.

Winning documents are chosen with ``row_number`` over ``matchid``; Spark inserts
a partial per-partition limit before the exchange, so re-sent copies of a match
are thinned before they are shuffled. The facts, item rows and match rows all
derive from that one exchange, and a fact carries its match's attributes with
it, so no later job needs to join facts back to matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.functions.exprs import MASKED_MODE, json_text, utc_day, whole_json
from matchlake.schemas import INFO_FIELDS, ITEM_SLOTS, MATCH_DOC_SCHEMA, PARTICIPANT_FIELDS, S

REASONS = ("unparsable", "no_info", "no_game_id", "no_platform_id", "no_puuid")

def _checked(doc: Column) -> Column:
    """Whether a parsed body is one JSON object, and its ``info``.

    Text counts only where the value is a JSON string. Fields that every job needs
    are converted here, a participant's others where they are used.
    """
    info = doc["info"]

    def fields(value: Column, declared, texts) -> list[Column]:
        return [(json_text(value[n]) if n in texts else value[n]).alias(n) for n, _ in declared]

    people = F.transform(info["participants"], lambda p: F.struct(*fields(p, PARTICIPANT_FIELDS, ["puuid"])))
    texts = [n for n, t in INFO_FIELDS if t == S]
    return F.struct(
        doc.isNotNull().alias("is_object"),
        F.when(info.isNotNull(), F.struct(*fields(info, INFO_FIELDS, texts), people.alias("participants"))).alias("info"))


def _reason(doc: Column, body: Column) -> Column:
    info = doc["info"]
    # Parses again, but only the few bodies without a game id.
    empty = F.coalesce(F.size(F.json_object_keys(F.get_json_object(body, "$.info"))) <= 0, F.lit(True))
    return (F.when(~doc["is_object"], F.lit("unparsable"))
            .when(info.isNull(), F.lit("no_info"))
            .when(info["gameId"].isNull(), F.when(empty, F.lit("no_info")).otherwise(F.lit("no_game_id")))
            .when(info["platformId"].isNull(), F.lit("no_platform_id"))
            .when(F.exists(info["participants"], lambda p: p["puuid"].isNull()), F.lit("no_puuid")))


def parse_match_docs(match_docs: DataFrame) -> DataFrame:
    """Adds ``doc`` (parsed), ``reason`` (null when valid) and ``matchid`` to landed rows."""
    doc = whole_json("body", MATCH_DOC_SCHEMA)
    # The one-element explode makes the parsed struct a generator output, so the
    # optimizer cannot inline from_json into filters and parse a body twice.
    parsed = match_docs.select("doc_seq", "landed_at", "body", F.explode(F.transform(F.array(doc), _checked)).alias("doc"))
    info = F.col("doc.info")
    return parsed.select(
        "doc_seq", "landed_at", "body", "doc",
        _reason(F.col("doc"), F.col("body")).alias("reason"),
        F.concat(info["platformId"], F.lit("_"), info["gameId"].cast("string")).alias("matchid"))


# Just enough of a body to know its match.
ID_SCHEMA = T.StructType([T.StructField("info", T.StructType([
    f for f in MATCH_DOC_SCHEMA["info"].dataType if f.name in ("gameId", "platformId")]))])


def is_json_object(body: str | Column) -> Column:
    """Whether a body is one JSON object: what rejected documents called 'unparsable' are not."""
    return whole_json(body, ID_SCHEMA).isNotNull()


def document_ids(match_docs: DataFrame) -> DataFrame:
    """(matchid, doc_seq, landed_at) of documents that name their match; reads nothing else of a body."""
    docs = match_docs.select("doc_seq", "landed_at", F.explode(F.array(whole_json("body", ID_SCHEMA)["info"])).alias("info"))
    matchid = F.concat(json_text(F.col("info.platformId")), F.lit("_"), F.col("info.gameId").cast("string"))
    return docs.select(matchid.alias("matchid"), "doc_seq", "landed_at").filter(F.col("matchid").isNotNull())


def invalid_match_documents(parsed: DataFrame, with_body: bool = False) -> DataFrame:
    """One row per distinct rejected landed row: doc_seq and the first failing reason."""
    cols = ["doc_seq", "reason"] + (["body", "landed_at"] if with_body else [])
    rejected = parsed.filter(F.col("reason").isNotNull())
    # Rows equal in doc_seq are copies, so their text need not be compared.
    return rejected.select(*cols).dropDuplicates(["doc_seq"])


def valid_docs(parsed: DataFrame) -> DataFrame:
    """Valid landed rows with the match-level fields projected out of ``doc``."""
    info = F.col("doc.info")
    return parsed.filter(F.col("reason").isNull()).select(
        "doc_seq", "landed_at", "matchid",
        info["gameCreation"].alias("match_time"),
        info["gameDuration"].alias("duration"),
        info["queueId"].cast("string").alias("queueid"),
        info["gameVersion"].alias("gameversion"),
        info["gameMode"].alias("game_mode"),
        info["participants"].alias("participants"))


def winning_docs(valid: DataFrame, *also: str) -> DataFrame:
    """Per matchid, the valid document with the greatest doc_seq.

    ``also`` names columns that follow from matchid, by which the rows may be partitioned.
    """
    w = Window.partitionBy(*also, "matchid").orderBy(F.col("doc_seq").desc())
    return valid.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def match_rows(winners: DataFrame) -> DataFrame:
    """The matches table: one row per matchid from its winning document."""
    return winners.select("matchid", "match_time", "duration", "queueid", "gameversion")


def kept_array() -> Column:
    """The document's participants without earlier positions of a repeated puuid."""
    parts = F.col("participants")
    return F.filter(parts, lambda p, i: ~F.exists(
        F.slice(parts, i + 2, F.greatest(F.size(parts), F.lit(1))),
        lambda q: q["puuid"] == p["puuid"]))


def masked_mode() -> Column:
    return F.coalesce(F.col("game_mode") == F.lit(MASKED_MODE), F.lit(False))


def _kept_participants(winners: DataFrame) -> DataFrame:
    """Explodes participants, keeping the last position of a puuid repeated in one document."""
    return (winners
            .select("matchid", "doc_seq", "match_time", "duration", "queueid", "gameversion",
                    masked_mode().alias("masked"), F.explode(kept_array()).alias("p")))


def match_fact_summary(winners: DataFrame) -> DataFrame:
    """Per match, from its winning document alone: facts, summed kills, masking and winners.

    Columns: matchid, match_time, queueid, players, total_kills (null when no
    fact has kills), masked (any fact without champion), winners.
    """
    kept = kept_array()
    masked = masked_mode()
    kills = F.filter(F.transform(kept, lambda p: p["kills"]), lambda k: k.isNotNull())
    return winners.select(
        "matchid", "match_time", "queueid",
        F.coalesce(F.size(kept), F.lit(0)).cast("bigint").alias("players"),
        F.when(~masked & (F.size(kills) > 0),
               F.aggregate(kills, F.lit(0).cast("bigint"), lambda acc, k: acc + k)).alias("total_kills"),
        (F.coalesce(F.size(kept) > 0, F.lit(False))
         & (masked | F.coalesce(F.exists(kept, lambda p: p["championId"].isNull()), F.lit(False))))
        .alias("masked"),
        F.coalesce(F.size(F.filter(kept, lambda p: F.coalesce(p["win"], F.lit(False)))), F.lit(0))
        .cast("bigint").alias("winners"))


def _fact_columns(masked: Column) -> list[Column]:
    def stat(expr: Column, name: str) -> Column:
        return F.when(~masked, expr).alias(name)

    p = F.col("p")
    return [
        F.concat(p["puuid"], F.col("matchid")).alias("participantid"),
        p["puuid"].alias("puuid"),
        F.col("matchid"),
        stat(p["championId"], "championid"),
        F.lit(None).cast("int").alias("queueid"),
        stat(json_text(p["teamPosition"]), "participant_role"),
        stat(p["goldEarned"], "gold_earned"),
        stat(p["totalDamageDealtToChampions"], "damage_dealt_to_champions"),
        stat(p["totalHeal"], "total_healing"),
        stat(p["kills"], "kills"),
        stat(p["deaths"], "deaths"),
        stat(p["assists"], "assists"),
        stat(p["visionScore"], "vision_score"),
        F.coalesce(p["win"], F.lit(False)).alias("win"),
    ]


def fact_keys(valid: DataFrame) -> DataFrame:
    """(puuid, matchid) of every fact, for jobs that need no more: nothing else is shuffled."""
    ids = valid.select("matchid", "doc_seq", F.array_distinct(F.transform("participants", lambda p: p["puuid"])).alias("puuids"))
    return winning_docs(ids).select(F.explode("puuids").alias("puuid"), "matchid")


FACT_COLUMNS = ["participantid", "puuid", "matchid", "championid", "queueid", "participant_role",
                "gold_earned", "damage_dealt_to_champions", "total_healing", "kills", "deaths",
                "assists", "vision_score", "win"]


def participant_facts(winners: DataFrame) -> DataFrame:
    """The match_participants table, with STRAWBERRY statistics masked."""
    return _kept_participants(winners).select(*_fact_columns(F.col("masked")))


def fact_rows(winners: DataFrame, *also: str | Column) -> DataFrame:
    """Facts with their match's attributes: the input of every analytic job.

    Adds match_time, duration, match_queueid (the match's queue id text),
    gameversion, masked and day (UTC date of match_time) to each fact, and
    ``also``, such as the document's doc_seq.
    """
    parts = _kept_participants(winners)
    return parts.select(
        *_fact_columns(F.col("masked")),
        F.col("match_time"), F.col("duration"), F.col("queueid").alias("match_queueid"),
        F.col("gameversion"), F.col("masked"), utc_day("match_time").alias("day"), *also)


def item_slots(winners: DataFrame) -> DataFrame:
    """Every unmasked fact with its item slots in one array: null or 0 where a slot is empty."""
    parts = _kept_participants(winners).filter(~F.col("masked"))
    return parts.select(
        F.concat(F.col("p.puuid"), F.col("matchid")).alias("participantid"),
        F.col("p.puuid").alias("puuid"), "matchid", F.col("p.championId").alias("championid"), "gameversion",
        F.coalesce(F.col("p.win"), F.lit(False)).alias("win"),
        F.array(*[F.col("p")[f"item{j}"] for j in range(ITEM_SLOTS)]).alias("slots"))


def owned_item_rows(winners: DataFrame) -> DataFrame:
    """Filled item slots of unmasked facts with the holder: participantid, itemid,
    item_slot, puuid, matchid, win and whether it is the holder's first slot with that item."""
    exploded = item_slots(winners).select("*", F.posexplode("slots").alias("item_slot", "itemid"))
    return (exploded.filter(F.col("itemid").isNotNull() & (F.col("itemid") != 0))
            .select("participantid", "itemid", F.col("item_slot").cast("int").alias("item_slot"),
                    "puuid", "matchid", "win",
                    (F.array_position("slots", F.col("itemid")) == F.col("item_slot") + 1).alias("first_slot")))


def participant_item_rows(winners: DataFrame) -> DataFrame:
    """The participant_items table: one row per filled slot of each unmasked fact."""
    return owned_item_rows(winners).select("participantid", "itemid", "item_slot")


def player_occurrences(valid: DataFrame) -> DataFrame:
    """Every participant of every valid landed row, with its arrival order.

    Columns: puuid, gamename, tagline, doc_seq, pos, matchid, match_time.
    """
    return valid.select("doc_seq", "matchid", "match_time",
                        F.posexplode("participants").alias("pos", "p")).select(
        F.col("p.puuid").alias("puuid"), json_text(F.col("p.riotIdGameName")).alias("gamename"),
        json_text(F.col("p.riotIdTagline")).alias("tagline"), "doc_seq", "pos", "matchid", "match_time")


def duplicate_match_documents(parsed: DataFrame) -> DataFrame:
    """Matches landed more than once: copies, distinct bodies, first and last doc_seq."""
    valid = parsed.filter(F.col("reason").isNull())
    return (valid.groupBy("matchid").agg(
        F.count(F.lit(1)).alias("copies"),
        # Bodies are compared byte for byte through a 128-bit digest, which keeps the
        # distinct set per match small however long the documents are.
        F.countDistinct(F.md5("body"), F.sha1("body")).alias("distinct_bodies"),
        F.min("doc_seq").alias("first_seq"), F.max("doc_seq").alias("last_seq"))
        .filter(F.col("copies") >= 2))


def late_arrivals(parsed: DataFrame) -> DataFrame:
    """Per UTC day of play: landed rows, rows landing over a day after the match end, max lag."""
    valid = valid_docs(parsed)
    end_ms = F.col("match_time") + F.col("duration") * 1000.0
    lag = F.unix_micros(F.col("landed_at")).cast("double") / 1e6 - end_ms / 1000.0
    rows = valid.select(utc_day("match_time").alias("day"), lag.alias("lag"))
    return (rows.filter(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count(F.when(F.col("lag") > 86400, 1)).alias("late_docs"),
        F.max("lag").alias("max_lag_seconds")))
