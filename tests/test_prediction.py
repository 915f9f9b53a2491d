"""Winner prediction: held-out accuracy and no use of scored editions' labels."""

import dataclasses

import pandas as pd
import pytest
from pyspark.sql import functions as F

from laurel.plans.prediction import winner_prediction
from laurel.sources.tables import Catalogue


def auc(y, p):
    ranks = pd.Series(p).rank(method="average").values
    pos = y == 1
    npos, nneg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - npos * (npos + 1) / 2) / (npos * nneg)


@pytest.fixture(scope="module")
def cat(spark, data_root):
    return Catalogue.read(spark, f"{data_root}/sf0.01")


def labelled(cat, scored):
    truth = cat.nomination.select("nomination_id", (F.col("won") == "1.0").cast("int").alias("y"))
    return scored.join(truth, "nomination_id").toPandas()


def test_scores_are_probabilities_with_useful_ranking(cat):
    scored = winner_prediction(cat)
    df = labelled(cat, scored)
    assert df.p_win.between(0, 1).all()
    ce = cat.category_edition.where(F.col("edition_id").between(81, 96))
    expected = cat.nomination.join(ce, "category_edition_id", "left_semi").count()
    assert len(df) == expected == scored.count()
    assert auc(df.y.values, df.p_win.values) >= 0.60


def test_labels_of_scored_editions_are_not_used(cat):
    scored_ce = cat.category_edition.where(F.col("edition_id") > 80).select("category_edition_id")
    flipped_noms = (cat.nomination.join(scored_ce.withColumn("scored", F.lit(True)),
                                        "category_edition_id", "left")
                    .withColumn("won", F.when(F.col("scored"),
                                              F.when(F.col("won") == "1.0", "nan").otherwise("1.0"))
                                .otherwise(F.col("won")))
                    .select(*cat.nomination.columns))
    flipped = dataclasses.replace(cat, nomination=flipped_noms)
    a = {r["nomination_id"]: r["p_win"] for r in winner_prediction(cat).collect()}
    b = {r["nomination_id"]: r["p_win"] for r in winner_prediction(flipped).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)
