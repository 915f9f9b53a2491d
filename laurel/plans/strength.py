"""Ratings of nominees by whom they won against.

The chance of a winner is its share of the strength of its field: itself and
the nominations that lost in the same category edition. A nomination is as
strong as the product of its entities' ratings. The ratings make the outcomes
that happened as likely as they can be, less half the sum of their squared
logarithms, which keeps them near 1 where little is known.

The search takes many rounds, so links are laid out once: in blocks of whole
category editions, beside parts of the entities. In a round each part sends a
block the ratings of the entities that occur in it, once each, and the block
answers how far its outcomes pull them. Only these numbers travel, in an order
that both sides know.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.functions.sentinels import is_true
from laurel.operators.buckets import Buckets
from laurel.plans.network import counted_links
from laurel.session import stored
from laurel.sources.tables import Catalogue

BLOCK_LINKS = 4_000_000  # links of a block, about: larger ones repeat fewer ratings, and take more memory
PART_LINKS = 1_000_000  # links of a part's entities, about
# Of each entity: its log rating, the way it goes, the slope there, how the slope changes on the way, its curvature.
STATE = {"value": np.float64, "way": np.float32, "slope": np.float32, "change": np.float32, "scale": np.float32}
SUMS = ("length", "along", "bend", "own", "mixed", "square", "largest")


def _lay_out(parts: int):
    """One row for the nominations of a block: its entities by part, and all else as arrays in order of the fields."""
    def lay_out(rows: pa.Table) -> pa.Table:
        field = rows["field"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        order = np.argsort(field, kind="stable")
        members = rows["members"].combine_chunks().take(pa.array(order))
        found = members.flatten().dictionary_encode()
        ids = found.dictionary
        part = np.fromiter((zlib.crc32(e) % parts for e in ids.cast(pa.binary()).to_pylist()), np.int32, len(ids))
        by_part = pc.sort_indices(pa.table({"part": part, "id": ids}), [("part", "ascending"), ("id", "ascending")]).to_numpy()
        place = np.empty(len(ids), np.int32)
        place[by_part] = np.arange(len(ids), dtype=np.int32)
        names, starts = np.unique(part[by_part], return_index=True)
        return pa.table({
            "block": rows["block"][:1], "parts": pa.array([names], pa.list_(pa.int32())),
            "ids": pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), pa.ListArray.from_arrays(
                pa.array(np.r_[starts, len(ids)], pa.int32()), ids.take(pa.array(by_part)))),
            "fields": [np.bincount(field).astype(np.int32).tobytes()],
            "won": [rows["won"].to_numpy()[order].tobytes()],
            "sizes": [pc.list_value_length(members).to_numpy().astype(np.int32).tobytes()],
            "links": [place[found.indices.to_numpy()].tobytes()]})
    return lay_out


def _find_places(rows: pa.Table) -> pa.Table:
    """One row for the entities of a part, with the places of those that each block asks for."""
    asked = rows["ids"].combine_chunks()
    found = asked.flatten().dictionary_encode()
    places = found.indices.to_numpy().astype(np.int32)
    sizes = pc.list_value_length(asked).to_numpy().astype(np.int32)
    return pa.table({"part": rows["part"][:1], "ids": pa.array([found.dictionary], pa.list_(pa.string())),
                     "blocks": pa.array([rows["block"].to_numpy()], pa.list_(pa.int32())),
                     "sizes": [sizes.tobytes()], "places": [places.tobytes()]})


def _per_block(row: dict) -> Iterator[tuple[int, np.ndarray]]:
    """Each block that a part sends to, with the places of the entities it asks for."""
    ends = np.cumsum(np.frombuffer(row["sizes"], np.int32))
    return zip(row["blocks"], np.split(np.frombuffer(row["places"], np.int32), ends[:-1]), strict=True)


def _moved(row: dict, far: float, keep: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log ratings after a step of length ``far``, the way to go next, and the scale of each entity."""
    value, way, slope, change, scale = (np.frombuffer(row[name], kind) for name, kind in STATE.items())
    return value + far * way.astype(float), ((slope - far * change) / scale + keep * way).astype(np.float32), scale


def _alone(slope: np.ndarray, bend: np.ndarray) -> np.ndarray:
    """Log ratings to start from: each entity's own best one if those it was nominated with moved alike."""
    up, value = np.maximum(slope + bend, 0), np.zeros(len(slope))
    for _ in range(60):
        down = bend * np.exp(2 * value)
        value = np.clip(value + (up - down - value) / (2 * down + 1), -20, 20)
    return value


def _outcomes(row: dict, value: np.ndarray, way: np.ndarray, start: bool) -> tuple[np.ndarray, np.ndarray, float]:
    """How far a block's outcomes pull the log rating of each of its entities, and how that changes along ``way``.

    At the start there is no way yet: then the second is how fast the pull changes with the rating itself.
    The last is the largest step of a nomination.
    """
    links, sizes = np.frombuffer(row["links"], np.int32), np.frombuffer(row["sizes"], np.int32)
    won, fields = np.frombuffer(row["won"], bool), np.frombuffer(row["fields"], np.int32)
    field, owner = np.repeat(np.arange(len(fields)), fields), np.repeat(np.arange(len(sizes)), sizes)

    def over_field(values: np.ndarray) -> np.ndarray:
        return np.bincount(field, values, len(fields))[field]

    weight, step = np.exp(np.bincount(owner, value[links], len(sizes))), np.bincount(owner, way[links], len(sizes))
    total = weight + over_field(np.where(won, 0, weight))
    # A loser meets every winner of its category edition; without a winner there is no field.
    met, chance = over_field(won / total), weight / total
    pull = np.where(won, 1 - chance, -weight * met)
    if start:
        turn = np.where(won, chance * (1 - chance), weight * met - weight ** 2 * over_field(won / total ** 2))
    else:
        mean = (weight * step + over_field(np.where(won, 0, weight * step))) / total
        turn = np.where(won, chance * (step - mean), weight * (step * met - over_field(won * mean / total)))
    return (np.bincount(links, pull[owner], len(value)), np.bincount(links, turn[owner], len(value)),
            float(np.abs(step).max(initial=0)))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def _record(**values: int | float | np.ndarray) -> pa.RecordBatch:
    """One row: whole numbers as int, others as double, arrays as their bytes."""
    return pa.RecordBatch.from_pydict({name: pa.array([x.tobytes()]) if isinstance(x, np.ndarray) else
                                       pa.array([x], pa.int32() if isinstance(x, int) else pa.float64())
                                       for name, x in values.items()})


def _round(blocks: Buckets, parts: Buckets, state: DataFrame, turn: int, far: float, keep: float) -> DataFrame:
    """The state after a step: pulls on all entities where it ends, and how they change on the way from there."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            value, way, _ = _moved(row, far, keep)
            for block, places in _per_block(row):
                yield _record(block=block, part=row["part"], value=value[places], way=way[places])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            sent = sorted(row["sent"], key=lambda s: s["part"])
            values = [np.frombuffer(s["value"]) for s in sent]
            ways = [np.frombuffer(s["way"], np.float32) for s in sent]
            pull, change, largest = _outcomes(row, np.concatenate(values), np.concatenate(ways), turn < 2)
            ends = np.cumsum([len(v) for v in values])[:-1]
            for s, pulls, changes in zip(sent, np.split(pull, ends), np.split(change, ends), strict=True):
                yield _record(part=s["part"], block=row["block"], pull=pulls, change=changes.astype(np.float32), largest=largest)

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            value, way, scale = _moved(row, far, keep)
            slope, change = -value, way.astype(float)
            answers = {a["block"]: a for a in row["answers"]}
            for block, places in _per_block(row):
                slope[places] += np.frombuffer(answers[block]["pull"])
                change[places] += np.frombuffer(answers[block]["change"], np.float32)
            if turn == 0:
                value, slope = _alone(slope, change), np.zeros(len(slope))
            if turn < 2:
                scale, change = 1 + change, np.zeros(len(change))
            sums = {"length": slope @ slope, "along": slope @ way, "bend": change @ way, "own": slope @ (slope / scale),
                    "mixed": slope @ (change / scale), "square": change @ (change / scale)}
            state = (x.astype(kind) for x, kind in zip((value, way, slope, change, scale), STATE.values(), strict=True))
            yield _record(part=row["part"], **dict(zip(STATE, state, strict=True)), **{k: float(x) for k, x in sums.items()},
                          largest=max(a["largest"] for a in answers.values()))

    places = parts.rows.drop("ids").join(state.select("part", *STATE), "part")
    sent = (places.mapInArrow(send, "block int, part int, value binary, way binary")
            .groupBy("block").agg(F.collect_list(F.struct("part", "value", "way")).alias("sent")))
    answers = (blocks.rows.join(sent, "block").mapInArrow(answer, "part int, block int, pull binary, change binary, largest double")
               .groupBy("part").agg(F.collect_list(F.struct("block", "pull", "change", "largest")).alias("answers")))
    return places.join(answers, "part").mapInArrow(
        receive, ", ".join(["part int", *(f"{name} binary" for name in STATE), *(f"{name} double" for name in SUMS)]))


def _ratings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, value in zip(batch.column("ids"), batch.column("value"), strict=True):
            yield pa.RecordBatch.from_arrays([ids.values, pa.array(np.exp(np.frombuffer(value.as_py())))], ["entity_id", "rating"])


def nominee_strength(cat: Catalogue, tolerance: float = 0.01) -> DataFrame:
    """One rating above 0 per entity with a counted link, within ``tolerance`` (a share) of the best ones.

    Conjugate gradients on the log ratings, scaled by each entity's own
    curvature, so very frequent entities do not slow the others down. No log
    rating is further from the solution than the length of the gradient, since
    the penalty alone bends by 1 in every direction: that ends the search.
    Nominations without a category edition met nobody and count for nothing.
    """
    links = counted_links(cat)
    n_links = links.count()
    if not n_links:
        return links.select("entity_id", F.lit(1.0).alias("rating"))
    members = links.groupBy("nomination_id").agg(F.collect_list("entity_id").alias("members"))
    field = F.col("category_edition_id")
    # Those without a category edition go to any block, as a field that nobody won.
    block = F.when(field.isNull(), F.xxhash64("nomination_id")).otherwise(F.xxhash64(field))
    nominations = (cat.nomination.join(members, "nomination_id", "left")
                   .select(F.pmod(block, F.lit(n_links // BLOCK_LINKS + 1)).cast("int").alias("block"), field.alias("field"),
                           (field.isNotNull() & is_true("won")).alias("won"),
                           F.coalesce("members", F.array().cast("array<string>")).alias("members")))
    laid_out = stored(nominations.groupBy("block").applyInArrow(
        _lay_out(n_links // PART_LINKS + 1), "block int, parts array<int>, ids array<array<string>>, fields binary, "
        "won binary, sizes binary, links binary"), "strength")
    asked = laid_out.select("block", F.explode(F.arrays_zip("parts", "ids")).alias("a")).select("block", "a.parts", "a.ids")
    parts = Buckets(asked.withColumnRenamed("parts", "part").groupBy("part").applyInArrow(
        _find_places, "part int, ids array<string>, blocks array<int>, sizes binary, places binary"), "part", "strength_parts")
    blocks = Buckets(laid_out.drop("parts", "ids"), "block", "strength_blocks")

    def filled(number: np.number) -> Column:
        return F.unhex(F.repeat(F.lit(number.tobytes().hex()), F.size("ids")))

    states = [Buckets(parts.rows.select("part", *(filled(kind(name == "scale")).alias(name) for name, kind in STATE.items())),
                      "part", "strength")]
    turn, far, keep = 0, 0.0, 0.0
    while True:
        states.append(Buckets(_round(blocks, parts, states[-1].rows, turn, far, keep), "part", "strength"))
        length, along, bend, own, mixed, square, largest = states[-1].rows.agg(
            *(F.sum(name) for name in SUMS[:-1]), F.max("largest")).first()
        if turn and math.sqrt(length) <= math.log1p(tolerance):
            break
        if turn > 1:
            far = along / bend
            # Shortened where chances change much on the way, so that no step overshoots.
            far = math.copysign(math.log1p(2 * largest * abs(far)) / (2 * largest), far) if largest else far
            keep = max(0.0, far * (far * square - mixed) / own)
        turn += 1
    ratings = stored(parts.rows.select("part", "ids").join(states[-1].rows.select("part", "value"), "part")
                     .mapInArrow(_ratings, "entity_id string, rating double"), "strength")
    for table in (blocks, parts, *states):
        table.forget()
    return ratings
