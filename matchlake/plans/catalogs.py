"""Game catalogs: build lists, champions, items, tags and queues.

Catalog inputs are small and do not grow with match volume (one document per
build, a few hundred entries each), so their results are broadcast into joins
with facts, behind a check of their estimated size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.exprs import EXTRA_QUEUE, QUEUE_ALIASES, json_text, patch_of, ratio, version_key, whole_json
from matchlake.operators.joins import small_side
from matchlake.schemas import (CHAMPION_CATALOG_SCHEMA, ITEM_CATALOG_SCHEMA, QUEUE_FEED_SCHEMA,
                               VERSION_LIST_SCHEMA)


def version_lists_parsed(version_lists: DataFrame) -> DataFrame:
    """Build lists that are non-empty JSON arrays of strings."""
    builds = F.transform(whole_json("body", VERSION_LIST_SCHEMA), json_text)
    return (version_lists.select("doc_seq", builds.alias("builds"))
            .filter((F.size("builds") > 0) & F.forall("builds", lambda b: b.isNotNull())))


def current_catalog_version(version_lists: DataFrame) -> DataFrame:
    """Element 0 (and element 1, ``previous``) of the newest non-empty build list.

    Element 0 is taken as listed, not as the greatest version.
    """
    newest = version_lists_parsed(version_lists).agg(F.max_by(F.struct("doc_seq", "builds"), "doc_seq").alias("n"))
    return newest.select(F.get(F.col("n.builds"), 0).alias("version"),
                         F.get(F.col("n.builds"), 1).alias("previous"),
                         F.col("n.doc_seq").alias("doc_seq")).filter(F.col("doc_seq").isNotNull())


def _build_docs(catalog: DataFrame, versions: DataFrame, column: str = "version") -> DataFrame:
    """Catalog documents of the build named in ``versions[column]``; repeated rows once."""
    wanted = versions.select(F.col(column).alias("version")).filter(F.col("version").isNotNull())
    docs = catalog.join(small_side(wanted), "version", "left_semi")
    return docs.dropDuplicates(["doc_seq"])


def champion_entries(champion_catalog: DataFrame) -> DataFrame:
    """Every entry of every champion document: version, doc_seq, id, name, title, tags."""
    data = F.from_json("body", CHAMPION_CATALOG_SCHEMA)["data"]
    ex = champion_catalog.select("version", "doc_seq", F.explode(data).alias("map_key", "e"))
    return ex.select("version", "doc_seq", "map_key",
                     F.col("e.key").try_cast("int").alias("id"),
                     F.col("e.name").alias("name"), F.col("e.title").alias("title"),
                     F.col("e.tags").alias("tags")).filter(F.col("id").isNotNull())


def item_entries(item_catalog: DataFrame) -> DataFrame:
    """Every entry of every item document: version, doc_seq, id, name, cost, depth, tags."""
    data = F.from_json("body", ITEM_CATALOG_SCHEMA)["data"]
    ex = item_catalog.select("version", "doc_seq", F.explode(data).alias("map_key", "e"))
    whole = F.col("map_key").rlike(r"^\s*[+-]?[0-9]+\s*$")
    return ex.select("version", "doc_seq", "map_key",
                     F.when(whole, F.col("map_key").try_cast("int")).alias("id"),
                     F.col("e.name").alias("name"), F.col("e.gold.total").alias("cost"),
                     F.col("e.depth").alias("depth"),
                     F.col("e.tags").alias("tags")).filter(F.col("id").isNotNull())


def _latest_per_id(entries: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("doc_seq").desc(), F.col("map_key").desc())
    return entries.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def champion_build(champion_catalog: DataFrame, versions: DataFrame, column: str = "version") -> DataFrame:
    """Winning champion entries (id, name, title, tags) of one build."""
    docs = _build_docs(champion_catalog, versions, column)
    return _latest_per_id(champion_entries(docs), ["id"])


def item_build(item_catalog: DataFrame, versions: DataFrame, column: str = "version") -> DataFrame:
    docs = _build_docs(item_catalog, versions, column)
    return _latest_per_id(item_entries(docs), ["id"])


def catalog_champions(champion_catalog: DataFrame, current: DataFrame) -> DataFrame:
    """The champions table of the current build: id from the entry's inner key."""
    return champion_build(champion_catalog, current).select(
        F.col("id").alias("championid"), F.col("name").alias("champion_name"),
        F.col("title").alias("champion_title"))


def catalog_items(item_catalog: DataFrame, current: DataFrame) -> DataFrame:
    """The items table of the current build: id from the map key."""
    return item_build(item_catalog, current).select(
        F.col("id").alias("itemid"), F.col("name").alias("item_name"),
        F.col("cost").alias("gold_cost"), F.col("depth").alias("item_depth"))


def queue_feed_rows(queue_catalog: DataFrame) -> DataFrame:
    """Rows of the newest queue feed with aliases applied and the constant row added.

    Columns: queueid, queue_name, queue_description, priority (0 native, 1 aliased,
    2 constant), pos.
    """
    newest = queue_catalog.agg(F.max_by("body", "doc_seq").alias("body"))
    return queue_rows_of(newest)


def queue_rows_of(feed: DataFrame) -> DataFrame:
    rows = feed.select(F.posexplode(F.from_json("body", QUEUE_FEED_SCHEMA)).alias("pos", "q"))
    qid = F.col("q.queueId")
    aliased = F.lit(False)
    mapped = qid
    for src, dst in QUEUE_ALIASES.items():
        aliased = aliased | (qid == src)
        mapped = F.when(qid == src, F.lit(dst)).otherwise(mapped)
    feed_rows = rows.select(mapped.alias("queueid"), F.col("q.map").alias("queue_name"),
                            F.col("q.description").alias("queue_description"),
                            F.when(F.coalesce(aliased, F.lit(False)), 1).otherwise(0).alias("priority"),
                            F.col("pos"))
    qid_c, name_c, desc_c = EXTRA_QUEUE
    extra = feed.sparkSession.range(1).select(
        F.lit(qid_c).alias("queueid"), F.lit(name_c).alias("queue_name"),
        F.lit(desc_c).alias("queue_description"), F.lit(2).alias("priority"), F.lit(0).alias("pos"))
    return feed_rows.unionByName(extra)


def catalog_queues(queue_catalog: DataFrame) -> DataFrame:
    """The queue_ids table: a native row beats an aliased one, which beats the constant."""
    return _queue_table(queue_feed_rows(queue_catalog))


def _queue_table(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("queueid").orderBy("priority", "pos")
    return (rows.filter(F.col("queueid").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("queueid", "queue_name", "queue_description"))


def previous_queue_table(queue_catalog: DataFrame) -> DataFrame:
    """queue_ids as built from the feed landed before the newest one."""
    # Queue feeds are a handful of rows, so ranking them in one task is fine.
    ranked = queue_catalog.withColumn("_rn", F.row_number().over(Window.orderBy(F.col("doc_seq").desc())))
    return _queue_table(queue_rows_of(ranked.filter("_rn = 2").select("body")))


def build_tag_pairs(champion_catalog: DataFrame, item_catalog: DataFrame, versions: DataFrame,
                    column: str) -> DataFrame:
    """(kind, id, tag) pairs listed by the winning entries of one build, repeats kept."""
    champs = champion_build(champion_catalog, versions, column).select(
        F.lit("champion").alias("kind"), "id", F.explode("tags").alias("tag"))
    items = item_build(item_catalog, versions, column).select(
        F.lit("item").alias("kind"), "id", F.explode("tags").alias("tag"))
    return champs.unionByName(items)


def catalog_tags(champion_catalog: DataFrame, item_catalog: DataFrame, version_lists: DataFrame) -> DataFrame:
    """Tag pairs of the current build merged over those stored from the previous build.

    Previous pairs are stored first; current pairs absent from storage are added,
    so dropped tags stay, and a tag listed twice in one entry is added twice.
    """
    current = current_catalog_version(version_lists)
    stored = build_tag_pairs(champion_catalog, item_catalog, current, "previous")
    batch = build_tag_pairs(champion_catalog, item_catalog, current, "version")
    return stored.unionByName(batch.join(stored, ["kind", "id", "tag"], "left_anti"))


def tagged_catalogs(champions: DataFrame, items: DataFrame, tags: DataFrame) -> DataFrame:
    """Champions and items in one shape, one row per tag (null tag when none)."""
    named = (champions.select(F.lit("champion").alias("kind"), F.col("championid").alias("id"),
                              F.col("champion_name").alias("name"))
             .unionByName(items.select(F.lit("item").alias("kind"), F.col("itemid").alias("id"),
                                       F.col("item_name").alias("name"))))
    return named.join(small_side(tags), ["kind", "id"], "left").select("kind", "id", "name", "tag")


def _build_shape(champion_catalog: DataFrame, item_catalog: DataFrame, versions: DataFrame,
                 column: str) -> DataFrame:
    sorted_tags = F.array_sort(F.array_distinct(F.col("tags")))
    champs = champion_build(champion_catalog, versions, column).select(
        F.lit("champion").alias("kind"), "id", "name", "title",
        F.lit(None).cast("int").alias("cost"), F.lit(None).cast("int").alias("depth"),
        sorted_tags.alias("tags"))
    items = item_build(item_catalog, versions, column).select(
        F.lit("item").alias("kind"), "id", "name", F.lit(None).cast("string").alias("title"),
        "cost", "depth", sorted_tags.alias("tags"))
    return champs.unionByName(items)


def two_newest_builds(champion_catalog: DataFrame, item_catalog: DataFrame) -> DataFrame:
    """The two newest catalog versions present, by numeric version order: old, new."""
    # One row per build: a small set, ranked in one task.
    versions = champion_catalog.select("version").unionByName(item_catalog.select("version")).distinct()
    ranked = versions.withColumn("_rn", F.row_number().over(
        Window.orderBy(version_key("version").desc(), F.col("version").desc())))
    top = ranked.filter("_rn <= 2").agg(
        F.max(F.when(F.col("_rn") == 2, F.col("version"))).alias("old"),
        F.max(F.when(F.col("_rn") == 1, F.col("version"))).alias("new"))
    return top


def catalog_version_diff(champion_catalog: DataFrame, item_catalog: DataFrame,
                         old: str | None = None, new: str | None = None) -> DataFrame:
    """Entries added, removed or changed between two builds, with old and new name."""
    spark = champion_catalog.sparkSession
    if old is None or new is None:
        builds = two_newest_builds(champion_catalog, item_catalog)
    else:
        builds = spark.createDataFrame([(old, new)], "old string, new string")
    a = _build_shape(champion_catalog, item_catalog, builds, "old").alias("a")
    b = _build_shape(champion_catalog, item_catalog, builds, "new").alias("b")
    j = a.join(b, (F.col("a.kind") == F.col("b.kind")) & (F.col("a.id") == F.col("b.id")), "full_outer")
    differs = F.lit(False)
    for c in ("name", "title", "cost", "depth", "tags"):
        differs = differs | ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    change = (F.when(F.col("a.id").isNull(), "added").when(F.col("b.id").isNull(), "removed")
              .when(differs, "changed"))
    return j.select(F.coalesce("a.kind", "b.kind").alias("kind"), F.coalesce("a.id", "b.id").alias("id"),
                    change.alias("change"), F.col("a.name").alias("old_name"),
                    F.col("b.name").alias("new_name")).filter(F.col("change").isNotNull())


def patch_change_impact(changes: DataFrame, builds: DataFrame, slots: DataFrame) -> DataFrame:
    """Use and win rate of each changed champion and item in the matches of the old and the new build.

    ``slots`` has the champion and item slots of every unmasked fact. Every fact is one
    use of its champion and of each item it holds, so one aggregate counts both kinds.
    """
    sides = builds.select(F.explode(F.array(*[F.struct(F.lit(b).alias("build"), patch_of(b).alias("patch"))
                                              for b in ("old", "new")])).alias("b")).select("b.*")
    facts = slots.withColumn("patch", patch_of("gameversion")).join(F.broadcast(sides), "patch")
    items = F.transform(F.array_distinct(F.filter("slots", lambda i: i.isNotNull() & (i != 0))),
                        lambda i: F.struct(F.lit("item").alias("kind"), i.alias("id")))
    champion = F.array(F.struct(F.lit("champion").alias("kind"), F.col("championid").alias("id")))
    # The use without kind counts the build's facts.
    everything = F.array(F.struct(F.lit(None).cast("string").alias("kind"), F.lit(None).cast("int").alias("id")))
    uses = facts.select("build", "win", F.explode(F.concat(everything, champion, items)).alias("u"))
    counts = uses.groupBy("build", "u.kind", "u.id").agg(F.count(F.lit(1)).alias("games"), F.count(F.when(F.col("win"), 1)).alias("wins"))
    counts = counts.checkpoint()
    out = changes.select("kind", "id", "change")
    for build in ("old", "new"):
        mine = counts.filter(F.col("build") == build)
        used = mine.filter(F.col("id").isNotNull()).select("kind", "id", F.col("games").alias(f"{build}_n"), F.col("wins").alias(f"{build}_w"))
        total = mine.filter(F.col("kind").isNull()).agg(F.max("games")).first()[0]
        out = (out.join(small_side(used), ["kind", "id"], "left")
               .withColumn(f"{build}_games", F.coalesce(f"{build}_n", F.lit(0)).cast("bigint"))
               .withColumn(f"{build}_use_rate", ratio(f"{build}_games", F.lit(total).cast("bigint")))
               .withColumn(f"{build}_win_rate", ratio(f"{build}_w", f"{build}_n")))
    return out.select("kind", "id", "change", "old_games", "new_games", "old_use_rate", "new_use_rate", "old_win_rate", "new_win_rate")


def item_cost_history(item_catalog: DataFrame) -> DataFrame:
    """Each item's total cost per build and its cost in the next-older build listing it."""
    entries = _latest_per_id(item_entries(item_catalog), ["id", "version"])
    w = Window.partitionBy("id").orderBy(version_key("version"), F.col("version"))
    return entries.select(F.col("id").alias("itemid"), "version", F.col("cost").alias("gold_cost"),
                          F.lag("cost").over(w).alias("previous_cost"))
