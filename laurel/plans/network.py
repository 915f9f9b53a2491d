"""The network of collaborators: distances and prominence.

Two entities are neighbours when they share a nomination. All jobs pass values
from entities to their nominations and back, so pairs of co-nominees are never
written out. Links count when their entity and nomination both exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.operators.skew import DealtRows, fits_broadcast, hot_keys, skew_join
from laurel.session import stored, work_dir
from laurel.sources.tables import Catalogue


def counted_links(cat: Catalogue) -> DataFrame:
    """Distinct links whose entity and nomination exist, written once for repeated use."""
    links = cat.nomination_entity.join(cat.nomination.select("nomination_id"), "nomination_id", "left_semi")
    known = skew_join(links, cat.entity.select("entity_id"), "entity_id", "left_semi")
    return stored(known.select("entity_id", "nomination_id").distinct(), "counted_links")


def _hot_entities(links: DataFrame) -> DataFrame | None:
    """Entities with very many links, found once; None when no join needs them."""
    return None if fits_broadcast(links) else stored(hot_keys(links, "entity_id"), "hot_entities")


def collaboration_distance(cat: Catalogue, entity_id: str = "co0000001") -> DataFrame:
    """How many shared nominations separate each reachable entity from ``entity_id``.

    A search by breadth: each round goes on only from the entities that the
    last one reached. Rounds are written side by side, so a lost executor
    costs one round and the plan does not grow with their number.
    """
    links = counted_links(cat)
    hot = _hot_entities(links)
    spark = links.sparkSession
    rounds = work_dir(spark, "collaboration_distance", fresh=True)
    schema = "entity_id string, distance int"
    newest = links.where(F.col("entity_id") == entity_id).select("entity_id").distinct()
    distance = 0
    while True:
        newest.write.parquet(f"{rounds}/distance={distance}")
        newest = spark.read.schema("entity_id string").parquet(f"{rounds}/distance={distance}")
        reached = spark.read.schema(schema).parquet(rounds)
        if newest.isEmpty():
            return reached
        shared = skew_join(links, newest, "entity_id", "left_semi", hot=hot).select("nomination_id").distinct()
        nearby = links.join(shared, "nomination_id", "left_semi").select("entity_id").distinct()
        newest = nearby.join(reached, "entity_id", "left_anti")
        distance += 1


def _close_enough(state: DataFrame, follow: float, tolerance: float) -> bool:
    """Whether the values in ``last``, which a round moved by ``change``, are within ``tolerance`` of the solution.

    If each change is at most s * (1 + k * weight), what follows from it adds up to at most
    s * (solution + k * weight / (1 - follow)), since a round passes on a share ``follow`` of the weights.
    With the k below, the second part is at most s times the value itself.
    """
    least = state.agg(F.min(F.col("last") / F.col("weight"))).first()[0] or 0.0
    allowed = 1 + max(least, 0.0) * (1 - follow) * F.col("weight")
    return (state.agg(F.max(F.col("change") / allowed)).first()[0] or 0.0) <= tolerance / (2 + tolerance)


def entity_prominence(cat: Catalogue, follow: float = 0.85, tolerance: float = 0.002) -> DataFrame:
    """How central each entity is: PageRank over shared nominations, within ``tolerance`` of the exact values.

    In multiples of the least prominence, an entity's value is 1 plus
    ``follow`` times what its neighbours pass on. Since the network has no
    direction, Chebyshev's iteration solves this in about a third of the
    rounds that plain repetition takes. It ends when no round could change an
    entity by more than a share of its value, so very prominent entities, whose
    values grow with the catalogue, don't add rounds (see ``_close_enough``).
    """
    links = counted_links(cat)
    sizes = links.groupBy("nomination_id").agg((F.count(F.lit(1)) - 1).alias("others"))
    others = links.join(sizes, "nomination_id")
    entities = stored(others.groupBy("entity_id").agg(F.sum("others").alias("weight"),
                                                      F.count_if(F.col("others") > 0).alias("shared")), "prominence")
    total, alone = entities.agg(F.count(F.lit(1)), F.count_if(F.col("weight") == 0)).first()
    if not total:
        return entities.select("entity_id", F.lit(0.0).alias("prominence"))
    least = (1 - follow) / (total - follow * alone)
    links = stored(others.where(F.col("others") > 0).select("entity_id", "nomination_id"), "prominence")
    by_entity, by_nomination = DealtRows(links, "entity_id", "links"), DealtRows(links, "nomination_id", "links")

    state = entities.where(F.col("weight") > 0).select("*", F.lit(1.0).alias("value"), F.lit(0.0).alias("last"))
    step = 1.0
    while True:
        passed = state.select("entity_id", (F.col("value") / F.col("weight")).alias("passed"))
        pooled = by_entity.join(passed).groupBy("nomination_id").agg(F.sum("passed").alias("pool"))
        received = by_nomination.join(pooled).groupBy("entity_id").agg(F.sum("pool").alias("pool"))
        own = F.col("value") / F.col("weight") * F.col("shared")
        moved = (state.join(received, "entity_id")
                 .withColumn("next", 1 + follow * (F.col("pool") - own))
                 .select("entity_id", "weight", "shared", (F.lit(step) * (F.col("next") - F.col("last")) + F.col("last"))
                         .alias("new"), F.col("value").alias("last"), F.abs(F.col("next") - F.col("value")).alias("change")))
        state = stored(moved, "prominence").withColumnRenamed("new", "value")
        if _close_enough(state, follow, tolerance):
            break
        step = 1 / (1 - follow ** 2 / 2) if step == 1.0 else 1 / (1 - follow ** 2 * step / 4)
    by_entity.forget()
    by_nomination.forget()
    # The last round measured the values before it.
    values = state.select("entity_id", F.col("last").alias("value"))
    return (entities.join(values, "entity_id", "left")
            .select("entity_id", (F.coalesce("value", F.lit(1.0)) * least).alias("prominence")))
