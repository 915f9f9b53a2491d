"""Token merge of ranked names into groups, computed without a serial walk.

The rule being reproduced is a walk over names in rank order: the first
name, and every name containing an exempt substring, starts a new group;
any other name is split into tokens (its pieces at single spaces, followed
by its pieces at ';', empty pieces kept) and, token by token, looks for the
first group in creation order whose starting name contains the token; the
first hit is joined, and with no hit the name starts a group of its own.

Groups are created in rank order, so for a token t the group a name would
join is the *earliest starter containing t*, and the token is a hit exactly
when that starter ranks before the name. The walk therefore reduces to
per-token aggregates over the relation (token, name containing it), built
by an equality join between tokens and the substrings of every name (the
empty token is contained in every name). Substrings are generated up to
16 characters, so a name of length L yields at most 16·L of them; a longer
token meets the names holding its 16-character prefix and is confirmed
with an exact containment test. Starter status is settled in
rounds: per token, the earliest known starter and the earliest undecided
name containing it; a name with a certain hit is a member, a name whose
every token is a certain miss is a starter. Each round settles at least the
earliest undecided name and is only joins and grouped minimums; no pair of
names is ever formed, so a token shared by many names costs one aggregate
row, not a quadratic join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.operators.skew import skew_join
from laurel.session import stored

# Longest substring generated per name position; longer tokens are found
# through their prefix of this length and confirmed with a containment test.
PREFIX = 16

_SUBSTRINGS = ("flatten(transform(sequence(1, length(name)), p -> "
               "transform(sequence(1, least(length(name) - p + 1, {k})), l -> substr(name, p, l))))"
               .format(k=PREFIX))


def _rank(prefix: str = "") -> Column:
    """Rank key: smaller is earlier (wins desc, nominations desc, name asc)."""
    return F.struct(-F.col(f"{prefix}wins").alias("w"), -F.col(f"{prefix}nominations").alias("n"),
                    F.col(f"{prefix}name").alias("name"))


def merge_groups(ranked: DataFrame, exempt: Sequence[str]) -> DataFrame:
    """Assign each name to its group.

    ``ranked`` has one row per distinct ``name`` with ``wins`` and
    ``nominations``. Returns ``name``, ``country`` (the starting name of the
    group it belongs to) and ``starts_group``.
    """
    rows = ranked.select("name", "wins", "nominations").withColumn("rk", _rank())
    is_exempt = F.lit(False)
    for word in exempt:
        is_exempt = is_exempt | F.col("name").contains(word)
    rows = stored(rows.withColumn("exempt", is_exempt), "token_merge")

    tokens = (rows.where(~F.col("exempt"))
              .select("name", "rk", F.posexplode(F.concat(F.split("name", " ", -1),
                                                          F.split("name", ";", -1))).alias("idx", "tok")))
    wanted = tokens.select("tok").distinct()
    pieces = rows.select("name", "rk", F.explode(F.expr(_SUBSTRINGS)).alias("sub"))
    short = (pieces.join(wanted.where(F.length("tok") <= PREFIX),
                         F.col("sub") == F.col("tok"), "inner")
             .select("tok", "name", "rk"))
    long_tokens = (wanted.where(F.length("tok") > PREFIX)
                   .withColumn("head", F.substring("tok", 1, PREFIX)))
    long = (pieces.where(F.length("sub") == PREFIX)
            .join(long_tokens, F.col("sub") == F.col("head"))
            .where(F.instr(F.col("name"), F.col("tok")) > 0)
            .select("tok", "name", "rk"))
    contained = stored(
        short.unionByName(long)
        .unionByName(rows.select(F.lit("").alias("tok"), "name", "rk"))
        .distinct(), "token_merge")

    status = rows.select("name", F.when(F.col("exempt"), F.lit("S")).otherwise(F.lit("U")).alias("status"))
    # Every round settles at least the earliest undecided name, so the loop ends.
    while not (undecided := status.where(F.col("status") == "U").select("name")).isEmpty():
        per_token = (contained.join(status, "name")
                     .groupBy("tok")
                     .agg(F.min(F.when(F.col("status") == "S", F.col("rk"))).alias("first_s"),
                          F.min(F.when(F.col("status") == "U", F.col("rk"))).alias("first_u")))
        hit = F.col("first_s").isNotNull() & (F.col("first_s") < F.col("rk"))
        unsure = ~hit & F.col("first_u").isNotNull() & (F.col("first_u") < F.col("rk"))
        # A token can stand in very many names, but has one row of its own: hot tokens are salted.
        verdict = (skew_join(tokens.join(undecided, "name", "left_semi"), per_token, "tok", "left")
                   .groupBy("name")
                   .agg(F.max(hit).alias("any_hit"), F.max(unsure).alias("any_unsure")))
        status = stored(
            status.join(verdict, "name", "left")
            .select("name", F.when(F.col("status") != "U", F.col("status"))
                    .when(F.col("any_hit"), F.lit("M"))
                    .when(~F.coalesce(F.col("any_unsure"), F.lit(False)), F.lit("S"))
                    .otherwise(F.lit("U")).alias("status")), "token_merge")

    first_starter = (contained.join(status.where(F.col("status") == "S"), "name")
                     .groupBy("tok").agg(F.min("rk").alias("first_s")))
    joined = (skew_join(tokens, first_starter, "tok")
              .where(F.col("first_s") < F.col("rk"))
              .groupBy("name")
              .agg(F.min(F.struct("idx", "first_s")).alias("best"))
              .select("name", F.col("best.first_s.name").alias("joined")))
    return (status.join(joined, "name", "left")
            .select("name",
                    F.when(F.col("status") == "S", F.col("name")).otherwise(F.col("joined"))
                    .alias("country"),
                    (F.col("status") == "S").alias("starts_group")))
