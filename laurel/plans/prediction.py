"""Winner prediction: learn from past editions which nominations win.

Features are built with Spark joins and windows, and never read a label of
an edition being scored:

* ``film_noms``: nominations of the same film in the same edition (a film
  nominated many times in one edition tends to be a front-runner);
* ``field``: nominations in the same category edition (more rivals, lower
  odds);
* ``film_total``: the film's nominations over all editions;
* ``n_entities``, ``has_company``, ``max_entity_total``: entities sharing
  the nomination, whether one is a company, and the most nominated one's
  total nominations;
* entity record: wins and nominations of the linked entities in editions
  before this one, with wins counted only from training editions;
* ``category_rate``: the category's win rate over training editions;
* presence flags of note, detail, citation and the multi-work flag.

A gradient-boosted tree classifier (Spark ML, trained on the training
editions' nominations only) scores every nomination of the scored
editions; ``p_win`` is the positive-class probability.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laurel.session import reliable_checkpoint

from laurel.functions.sentinels import is_present, is_true
from laurel.operators.skew import skew_join
from laurel.plans.common import left_join_present
from laurel.sources.tables import Catalogue

FEATURES = ["film_noms", "film_total", "field", "n_entities", "has_company", "max_entity_total", "max_prior_wins", "max_prior_rate",
            "sum_prior_noms", "category_rate", "has_note", "has_detail", "has_citation",
            "multi_work", "has_film"]


def nomination_features(cat: Catalogue, last_training_edition: int) -> DataFrame:
    """One row per nomination with a known edition: id, edition, label and features."""
    ce = cat.category_edition.select("category_edition_id", "edition_id", "category_id")
    noms = (cat.nomination.join(ce, "category_edition_id")
            .select("nomination_id", "category_edition_id", "edition_id", "category_id", "film_id",
                    is_true("won").alias("won"),
                    is_present("note").cast("double").alias("has_note"),
                    is_present("detail").cast("double").alias("has_detail"),
                    is_present("citation").cast("double").alias("has_citation"),
                    is_true("multi_film").cast("double").alias("multi_work"),
                    is_present("film_id").cast("double").alias("has_film")))
    training = F.col("edition_id") <= last_training_edition

    film_noms = (noms.where(is_present("film_id")).groupBy("film_id", "edition_id")
                 .agg(F.count(F.lit(1)).alias("film_noms")))
    film_total = (noms.where(is_present("film_id")).groupBy("film_id")
                  .agg(F.count(F.lit(1)).alias("film_total")))
    field = noms.groupBy("category_edition_id").agg(F.count(F.lit(1)).alias("field"))
    category_rate = (noms.where(training).groupBy("category_id")
                     .agg(((F.count_if("won") + 1) / (F.count(F.lit(1)) + 4)).alias("category_rate")))

    links = cat.nomination_entity.join(noms.select("nomination_id", "edition_id", "won"), "nomination_id")
    per_edition = links.groupBy("entity_id", "edition_id").agg(
        F.count(F.lit(1)).alias("noms"),
        F.count_if(F.col("won") & (F.col("edition_id") <= last_training_edition)).alias("wins"))
    # One row per (entity, edition): the window is bounded by the number of editions.
    before = Window.partitionBy("entity_id").orderBy("edition_id").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy("entity_id")
    prior = per_edition.select(
        "entity_id", "edition_id",
        F.coalesce(F.sum("noms").over(before), F.lit(0)).alias("prior_noms"),
        F.coalesce(F.sum("wins").over(before), F.lit(0)).alias("prior_wins"),
        F.sum("noms").over(whole).alias("entity_total"))
    # One row per (entity, edition) on the prior side; a very frequent entity's
    # links are split off and joined by broadcast (laurel.operators.skew).
    entity_record = (skew_join(links.select("nomination_id", "entity_id", "edition_id"), prior,
                               ["entity_id", "edition_id"])
                     .groupBy("nomination_id")
                     .agg(F.count(F.lit(1)).alias("n_entities"),
                          F.max("prior_wins").alias("max_prior_wins"),
                          F.max((F.col("prior_wins") + 1) / (F.col("prior_noms") + 4)).alias("max_prior_rate"),
                          F.sum("prior_noms").alias("sum_prior_noms"),
                          F.max("entity_total").alias("max_entity_total"),
                          F.max(F.lower("entity_id").startswith("co").cast("int")).alias("has_company")))

    # Nominations without a film skip the film joins instead of meeting in one task.
    with_film = left_join_present(left_join_present(noms, film_noms, ["film_id", "edition_id"], "film_id"),
                                  film_total, "film_id", "film_id")
    out = (with_film
           .join(field, "category_edition_id", "left")
           .join(category_rate, "category_id", "left")
           .join(entity_record, "nomination_id", "left"))
    filled = {"film_noms": 0, "film_total": 0, "has_company": 0, "max_entity_total": 0,
              "n_entities": 0, "max_prior_wins": 0, "max_prior_rate": 0.25,
              "sum_prior_noms": 0, "category_rate": 0.25}
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(float(v))).alias(c) for c, v in filled.items()]
    return out.select("nomination_id", "edition_id", F.col("won").cast("double").alias("label"),
                      F.col("field").cast("double").alias("field"), *cols,
                      "has_note", "has_detail", "has_citation", "multi_work", "has_film")


def winner_prediction(cat: Catalogue, last_training_edition: int = 80,
                      first_scored_edition: int = 81, last_scored_edition: int = 96,
                      seed: int = 7) -> DataFrame:
    """Score the nominations of the scored editions with a model of the training editions."""
    feats = nomination_features(cat, last_training_edition)
    feats = reliable_checkpoint(feats)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = assembler.transform(feats.where(F.col("edition_id") <= last_training_edition))
    score = assembler.transform(feats.where(F.col("edition_id").between(first_scored_edition,
                                                                        last_scored_edition)))
    model = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4,
                          stepSize=0.1, seed=seed).fit(train)
    return (model.transform(score)
            .select("nomination_id", vector_to_array("probability")[1].alias("p_win")))
