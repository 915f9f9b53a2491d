"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector a code, the sides it lies on along random
directions one after another, and sorts all vectors by it. Similar vectors
share long beginnings and so stand close together. Sides are taken from the
centre of the region that the code has led to so far, so vectors of a dense
topic are told apart as well as others. The order is cut into windows; each
window is compared with itself and the next by exact cosine, and the verified
links of all passes are united into components. Passes go on until a whole
round of them joins nothing more, so a larger table gets more passes.

Links never leave a component, so they are counted there, exactly: a vector
so near its component's centre that all members must be within reach (by the
triangle inequality of angles) is linked to each of them, and only the others
are compared, in blocks of bounded size. A large group of near copies thus
costs one comparison per vector, and pairs are never listed.

Defined cases: vectors that are null, zero or hold null or non-finite
components link with nothing and are their own component; a null id has no
component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.llm.unions import in_blocks, star_links
from laurel.llm.vectors import unit_rows, usable_vectors
from laurel.operators.components import connected_components
from laurel.operators.numbering import number_rows
from laurel.session import stored

PASSES = 8  # in a round; there are two rounds at least
WINDOW = 512
BITS = 62  # signs in a code
PLACING = 5000  # vectors that place the centres of regions; all vectors are compared
IN_REGION = 64  # of those, in the smallest region with a centre of its own


def _means(values: np.ndarray, region: np.ndarray, regions: int) -> np.ndarray:
    """Mean row of ``values`` in each region; that of all rows where a region is empty."""
    sums, n = np.zeros((regions, values.shape[1])), np.bincount(region, minlength=regions)[:, None]
    np.add.at(sums, region, values)
    return np.where(n > 0, sums / np.maximum(n, 1), values.mean(0))


def _coder(some: np.ndarray, seed: list[int]) -> Callable[[np.ndarray], np.ndarray]:
    """The function that gives unit rows their codes in one pass, with regions placed by the unit rows ``some``."""
    directions = np.random.default_rng(seed).standard_normal((some.shape[1], BITS))
    along, region, limits = some @ directions, np.zeros(len(some), np.int64), []
    for bit in range(max(0, int(np.log2(len(some) / IN_REGION)))):
        limits.append(_means(along[:, bit:bit + 1], region, 2**bit)[:, 0])
        region = 2 * region + (along[:, bit] > limits[bit][region])
    centres = _means(along[:, len(limits):], region, 2**len(limits))

    def code(unit: np.ndarray) -> np.ndarray:
        along, region = unit @ directions, np.zeros(len(unit), np.int64)
        for bit, limit in enumerate(limits):
            region = 2 * region + (along[:, bit] > limit[region])
        signs = along[:, len(limits):] > centres[region]
        return (region << signs.shape[1]) + signs @ (1 << np.arange(signs.shape[1] - 1, -1, -1))

    return code


def _with_codes(vectors: DataFrame, coders: list[Callable[[np.ndarray], np.ndarray]]) -> DataFrame:
    """One row per vector and pass, with the vector's code in that pass."""
    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                unit = unit_rows(part["vector"])
                yield part.assign(codes=list(np.stack([code(unit) for code in coders], 1)))

    return (vectors.mapInPandas(add, "vec_id long, vector array<double>, codes array<long>")
            .select("vec_id", "vector", F.posexplode("codes").alias("pass", "code"))
            .withColumn("tie", F.xxhash64("pass", "vec_id")))


def _links_in_windows(cosine: float):
    def link(part: pd.DataFrame) -> pd.DataFrame:
        unit = unit_rows(part["vector"])
        a, b = np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
        return star_links(part["vec_id"].to_numpy(), a, b)
    return link


def _count_links(cosine: float):
    def count(some: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if not len(some) or not len(members):
            return pd.DataFrame({"vec_id": [], "n": []})
        linked = unit_rows(some["vector"]) @ unit_rows(members["vector"]).T >= cosine
        linked &= some["vec_id"].to_numpy()[:, None] != members["vec_id"].to_numpy()
        return pd.DataFrame({"vec_id": some["vec_id"], "n": linked.sum(1)})
    return count


def near_duplicate_vectors(rows: DataFrame, cosine: float = 0.9, passes: int = PASSES, window: int = WINDOW,
                           seed: int = 3) -> DataFrame:
    """One row per vector id: ``vec_id``, ``n_links``, ``component_id`` (its smallest id), ``kept``.

    ``rows`` has ``vec_id`` and ``embedding``. ``kept`` marks one vector of each component.
    ``passes`` is the number of passes in a round.
    """
    vectors = stored(usable_vectors(rows), "near-vectors")
    placing = [r["vector"] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PLACING).collect()]
    some = unit_rows(placing) if placing else np.zeros((1, 1))
    components, joined = None, -1
    for turn in count():
        coders = [_coder(some, [seed, turn, i]) for i in range(passes)]
        placed = number_rows(_with_codes(vectors, coders), ["pass", "code", "tie", "vec_id"], "place")
        windows = placed.select("vec_id", "vector", F.explode(F.array(
            F.floor(F.col("place") / window), F.floor(F.col("place") / window) - 1)).alias("window"))
        links = stored(windows.groupBy("window").applyInPandas(_links_in_windows(cosine), "node long, root long"),
                       "near-vectors")
        if components is not None:
            links = links.unionByName(components.select(F.col("vec_id").alias("node"), F.col("component").alias("root")))
        components = stored(connected_components(links, "node", "root").withColumnRenamed("node", "vec_id"), "near-vectors")
        before, joined = joined, components.where("vec_id != component").count()
        if joined == before:
            break

    members = stored(components.join(vectors, "vec_id"), "near-vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    unit = members.select("component", "vec_id", "vector", F.transform("vector", lambda x: x / length).alias("unit"))
    dims = (vectors.select(F.size("vector")).first() or [0])[0]
    centres = unit.groupBy("component").agg(F.count(F.lit(1)).alias("size"), F.array(
        *[F.sum(F.get("unit", F.lit(i))) for i in range(dims)]).cast("array<double>").alias("centre"))
    far = F.acos(F.least(F.lit(1.0), F.aggregate(F.zip_with("unit", "centre", lambda a, b: a * b), F.lit(0.0),
                                                lambda s, x: s + x)
                         / F.sqrt(F.aggregate("centre", F.lit(0.0), lambda s, x: s + x * x))))
    angles = unit.join(centres, "component").select("component", "vec_id", "size", far.alias("angle"))
    angles = stored(angles, "near-vectors")
    widest = angles.groupBy("component").agg(F.max("angle").alias("widest"))
    reach = float(np.arccos(cosine)) - 1e-6
    judged = angles.join(widest, "component").withColumn("all", F.col("angle") + F.col("widest") <= reach)
    open_ones = members.join(judged.where(~F.coalesce("all", F.lit(False))).select("vec_id"), "vec_id", "left_semi")
    some, others = in_blocks(open_ones, members, "component", "vec_id")
    keys = ["component", "_l", "_r"]
    counted = (some.groupBy(*keys).cogroup(others.groupBy(*keys))
               .applyInPandas(_count_links(cosine), "vec_id long, n long"))
    counts = (judged.where("all").select("vec_id", (F.col("size") - 1).alias("n")).unionByName(counted)
              .groupBy("vec_id").agg(F.sum("n").alias("n_links")))
    found = components.join(counts, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return (rows.select(F.col("vec_id").cast("long").alias("vec_id")).distinct().join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept")))
