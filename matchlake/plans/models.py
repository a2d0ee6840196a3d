"""Learned models over facts: win prediction, draft strength, playstyles, churn.

Features are built with DataFrame expressions and the models are Spark ML
estimators, so training is distributed over the example rows. Train and test
splits are deterministic functions of the ids.
"""

from __future__ import annotations

import datetime as dt

import numpy as np

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.exprs import ratio
from matchlake.plans.analytics import two_team_facts, unmasked

WIN_STATS = ["kills", "deaths", "assists", "gold_earned", "damage_dealt_to_champions", "total_healing",
             "vision_score", "duration"]


def is_test_match(matchid_col="matchid"):
    """A fixed fifth of matches, chosen by a hash of the match id, is held out for testing.

    Landed match ids are all multiples of 100, so a rule on the numeric part
    alone (divisible by 5) would hold out every match.
    """
    return F.pmod(F.xxhash64(F.col(matchid_col)), F.lit(5)) == 0


def win_prediction_model(fact_rows: DataFrame) -> DataFrame:
    """P(win) of each held-out unmasked fact from its end-of-match statistics and role.

    Logistic regression on standardised counters (nulls as 0 plus a null flag per
    counter), per-minute rates, and the one-hot role.
    """
    facts = unmasked(fact_rows)
    minutes = F.when(F.col("duration") > 0, F.col("duration") / 60.0)
    cols = []
    for c in WIN_STATS:
        facts = facts.withColumn(f"_f_{c}", F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
        facts = facts.withColumn(f"_n_{c}", F.col(c).isNull().cast("double"))
        cols += [f"_f_{c}", f"_n_{c}"]
    for c in ["kills", "deaths", "assists", "gold_earned", "damage_dealt_to_champions", "vision_score"]:
        facts = facts.withColumn(f"_r_{c}", F.coalesce(F.col(c) / minutes, F.lit(0.0)))
        cols.append(f"_r_{c}")
    facts = (facts.withColumn("_kda", F.coalesce((F.col("kills") + F.col("assists")) / F.greatest(F.col("deaths"), F.lit(1)), F.lit(0.0)))
             .withColumn("_role", F.concat(F.lit("role:"), F.coalesce(F.col("participant_role"), F.lit(""))))
             .withColumn("label", F.col("win").cast("double"))
             .withColumn("_test", is_test_match()))
    cols.append("_kda")
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="_role", outputCol="_role_i", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_role_i"], outputCols=["_role_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=cols + ["_role_v"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])
    model = pipe.fit(facts.filter(~F.col("_test")))
    scored = model.transform(facts.filter(F.col("_test")))
    return scored.select("participantid", vector_to_array("probability")[1].alias("p_win"))


def _team_examples(fact_rows: DataFrame) -> DataFrame:
    teams = two_team_facts(fact_rows).filter(~F.col("masked"))
    per_team = teams.groupBy("matchid", "win").agg(
        F.collect_list(F.col("championid").cast("string")).alias("champs"))
    a, b = per_team.alias("a"), per_team.alias("b")
    return a.join(b, (F.col("a.matchid") == F.col("b.matchid")) & (F.col("a.win") != F.col("b.win"))).select(
        F.col("a.matchid").alias("matchid"), F.col("a.win").alias("team_win"),
        F.col("a.champs").alias("own"), F.col("b.champs").alias("other"))


def _log_loss(scored: DataFrame, p: str = "_p") -> float:
    eps = 1e-12
    pc = F.least(F.greatest(F.col(p), F.lit(eps)), F.lit(1 - eps))
    loss = -F.when(F.col("team_win"), F.log(pc)).otherwise(F.log(1 - pc))
    return scored.agg(F.avg(loss)).first()[0]


def _antisymmetric(scored: DataFrame, shrink: float = 1.0) -> DataFrame:
    """P(win) from the margins of both sides of a match, so the pair sums to 1."""
    w = Window.partitionBy("matchid")
    other = F.sum("_m").over(w) - F.col("_m")
    return scored.withColumn("_p", 1.0 / (1.0 + F.exp(-shrink * (F.col("_m") - other) / 2.0)))


# Regularisation strengths tried for the draft model, strongest last.
DRAFT_REG_GRID = (0.01, 0.1, 1.0, 10.0)


def draft_win_model(fact_rows: DataFrame) -> DataFrame:
    """P(win) of each held-out team from the champions on both sides.

    Each team is an example with its own picks and the opponents' picks as
    features, and both orientations of every match are trained on. The margins
    of a match's two sides are antisymmetrised, so their probabilities sum to 1.
    The regularisation is chosen on a validation fifth of the training matches;
    when no fitted model beats an even guess there, the even guess is used.
    """
    from pyspark.ml.feature import CountVectorizer

    ex = _team_examples(fact_rows).withColumn("_test", is_test_match())
    ex = ex.withColumn("tokens", F.concat(F.transform("own", lambda c: F.concat(F.lit("o"), F.coalesce(c, F.lit("?")))),
                                          F.transform("other", lambda c: F.concat(F.lit("x"), F.coalesce(c, F.lit("?"))))))
    ex = ex.withColumn("label", F.col("team_win").cast("double"))
    train = ex.filter(~F.col("_test"))
    vectorizer = CountVectorizer(inputCol="tokens", outputCol="features", minDF=1.0).fit(train)
    train_v = vectorizer.transform(train).withColumn(
        "_val", F.pmod(F.xxhash64(F.col("matchid"), F.lit("validation")), F.lit(5)) == 0).cache()

    def margins(model, df):
        return model.transform(df).select("matchid", "team_win", vector_to_array("rawPrediction")[1].alias("_m"))

    best_reg, best_loss = None, float(np.log(2.0))
    for reg in DRAFT_REG_GRID:
        lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=reg,
                                fitIntercept=False)
        fitted = lr.fit(train_v.filter(~F.col("_val")))
        loss = _log_loss(_antisymmetric(margins(fitted, train_v.filter(F.col("_val")))))
        if loss is not None and loss < best_loss:
            best_reg, best_loss = reg, loss
    test_v = vectorizer.transform(ex.filter(F.col("_test")))
    if best_reg is None:
        scored = test_v.select("matchid", "team_win", F.lit(0.0).alias("_m"))
    else:
        final = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=best_reg,
                                   fitIntercept=False).fit(train_v)
        scored = margins(final, test_v)
    train_v.unpersist()
    return _antisymmetric(scored).select("matchid", "team_win", F.col("_p").alias("p_win"))


PLAYSTYLE_STATS = ["kills", "deaths", "assists", "gold_earned", "damage_dealt_to_champions", "total_healing",
                   "vision_score"]


def playstyle_clusters(fact_rows: DataFrame, k: int = 6, min_facts: int = 10, seed: int = 7) -> DataFrame:
    """Players with ``min_facts`` unmasked facts grouped into ``k`` clusters of standardised mean stats."""
    means = (unmasked(fact_rows).groupBy("puuid")
             .agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in PLAYSTYLE_STATS])
             .filter(F.col("_n") >= min_facts).na.fill(0.0, subset=PLAYSTYLE_STATS)
             .checkpoint())  # fitting passes over the players many times, over their facts once
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=PLAYSTYLE_STATS, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=100, initMode="k-means||", featuresCol="features", predictionCol="cluster"),
    ])
    model = pipe.fit(means)
    return model.transform(means).select("puuid", F.col("cluster").cast("int").alias("cluster"))


CHURN_CUT = dt.date(2026, 6, 1)


def churn_features(fact_rows: DataFrame, cut: dt.date = CHURN_CUT) -> DataFrame:
    """Per player active in the 60 days before ``cut``: features from before it and the label."""
    # Days first: however many facts a player has, few rows per task reach the shuffle.
    daily = (fact_rows.filter(F.col("day") < F.date_add(F.lit(cut), 30)).groupBy("puuid", "day")
             .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("win"), 1)).alias("won")))
    before = F.col("day") < F.lit(cut)

    def games(days: int):
        return F.coalesce(F.sum(F.when(before & (F.col("day") >= F.date_sub(F.lit(cut), days)), F.col("n"))), F.lit(0))

    total = F.sum(F.when(before, F.col("n")))
    return (daily.groupBy("puuid").agg(
        total.alias("games"), games(14).alias("games_14d"), games(30).alias("games_30d"), games(60).alias("games_60d"),
        F.datediff(F.lit(cut), F.max(F.when(before, F.col("day")))).alias("recency"),
        F.datediff(F.lit(cut), F.min(F.when(before, F.col("day")))).alias("tenure"),
        F.count(F.when(before, 1)).alias("active_days"),
        ratio(F.sum(F.when(before, F.col("won"))), total).alias("win_rate"),
        (F.count(F.when(~before, 1)) == 0).cast("double").alias("label"))
        .filter(F.col("games_60d") > 0))


def churn_risk_model(fact_rows: DataFrame, cut: dt.date = CHURN_CUT) -> DataFrame:
    """P(no fact in the 30 days after ``cut``) for every player active in the 60 days before.

    Trained on players outside the held-out fifth (by a hash of puuid); every
    eligible player is scored.
    """
    data = churn_features(fact_rows, cut)
    feats = ["games", "games_14d", "games_30d", "games_60d", "recency", "tenure", "active_days", "win_rate"]
    for c in feats:
        data = data.withColumn(c, F.col(c).cast("double"))
    data = data.withColumn("_log_games", F.log1p("games")).withColumn("_log_recency", F.log1p("recency"))
    data = data.checkpoint()  # fitting and scoring pass over the players several times, over their facts once
    cols = feats + ["_log_games", "_log_recency"]
    test = F.pmod(F.xxhash64("puuid"), F.lit(5)) == 0
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    model = pipe.fit(data.filter(~test))
    return model.transform(data).select("puuid", vector_to_array("probability")[1].alias("p_churn"))
