import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchlake.plans import models
from matchlake.plans.landing import Landing

from samples import data_dir


def auc(y, p):
    y = np.asarray(y).astype(int)
    r = pd.Series(p).rank().values
    n1 = y.sum()
    n0 = len(y) - n1
    return (r[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


@pytest.fixture(scope="module")
def land(spark):
    return Landing(spark, str(data_dir() / "sf0.01"))


def test_draft_probabilities_pair_up(land):
    out = models.draft_win_model(land.fact_rows).toPandas()
    assert len(out) > 0
    assert (out.groupby("matchid").p_win.sum() - 1).abs().max() <= 0.01
    p = out.p_win.clip(1e-12, 1 - 1e-12)
    loss = -np.mean(np.where(out.team_win, np.log(p), np.log(1 - p)))
    assert loss <= np.log(2) + 1e-9


def test_churn_ranks_leavers_above_stayers(land):
    scored = models.churn_risk_model(land.fact_rows)
    labels = models.churn_features(land.fact_rows).select(
        "puuid", "label", (F.pmod(F.xxhash64("puuid"), F.lit(5)) == 0).alias("test"))
    df = scored.join(labels, "puuid").toPandas()
    assert df.p_churn.between(0, 1).all()
    test = df[df.test]
    assert auc(test.label, test.p_churn) >= 0.65


def test_playstyles_beat_random_centres(land):
    out = models.playstyle_clusters(land.fact_rows, k=6)
    assert out.select("cluster").distinct().count() == 6
    means = (models.unmasked(land.fact_rows).groupBy("puuid")
             .agg(F.count("*").alias("n"), *[F.avg(c).alias(c) for c in models.PLAYSTYLE_STATS])
             .filter("n >= 10").na.fill(0.0).toPandas().set_index("puuid"))
    x = means[models.PLAYSTYLE_STATS]
    z = (x - x.mean()) / x.std(ddof=0).replace(0, 1)
    assign = out.toPandas().set_index("puuid").cluster.reindex(z.index)
    wcss = sum(((z[assign == c] - z[assign == c].mean()) ** 2).sum().sum() for c in range(6))
    rng = np.random.default_rng(0)
    centres = z.iloc[rng.choice(len(z), 6, replace=False)].values
    d = ((z.values[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert wcss <= d.min(axis=1).sum()


@pytest.mark.parametrize("model", [models.churn_risk_model, models.playstyle_clusters])
def test_fitting_does_not_compute_the_facts_again(land, monkeypatch, model):
    plans, fit = [], models.Pipeline.fit
    monkeypatch.setattr(models.Pipeline, "fit", lambda self, df: plans.append(
        df._jdf.queryExecution().executedPlan().toString()) or fit(self, df))
    model(land.fact_rows)
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_win_model_scores_held_out_facts(land):
    out = models.win_prediction_model(land.fact_rows)
    test_facts = models.unmasked(land.fact_rows).filter(models.is_test_match())
    assert out.count() == test_facts.count()
    assert out.filter(~F.col("p_win").between(0, 1)).count() == 0


def test_win_model_finds_a_planted_signal(land):
    # Made-up kills: winners have six more on average.
    facts = land.fact_rows.withColumn("kills", (F.when(F.col("win"), 6).otherwise(0) + F.pmod(F.hash("participantid"), F.lit(8))).cast("int"))
    df = models.win_prediction_model(facts).join(facts.select("participantid", "win"), "participantid").toPandas()
    assert auc(df.win, df.p_win) >= 0.9


def test_draft_model_finds_a_planted_signal(land):
    # Made-up picks: winners choose among champions 1 to 4, losers among 3 to 6.
    facts = land.fact_rows.withColumn("championid", (F.when(F.col("win"), 1).otherwise(3) + F.pmod(F.hash("participantid"), F.lit(4))).cast("int"))
    df = models.draft_win_model(facts).toPandas()
    assert auc(df.team_win, df.p_win) >= 0.9
