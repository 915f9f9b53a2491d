"""Format-preserving pseudonyms for personal data in text.

Values that identify a person or open a door are found by pattern and, where
the format has a rule, validated: payment cards by their check digit, phone
numbers without ``+1`` and brackets by their area code, dates by the calendar,
addresses by their range.
Each is replaced by another value of the same format, computed with a keyed
Feistel network over its symbols. The network is a permutation of the format,
so equal values get equal pseudonyms in every document, different values stay
different, and whoever holds the key can undo it. Invalid look-alikes and all
other text stay as they are.

A value is a list of symbols, each with the number of symbols possible in its
place: a digit 10, a letter 26, a part of an address 256. In every round one
half of the symbols is shifted, place by place, by a keyed hash of the other
half, so no symbol ever leaves its place's alphabet.

Everything is SQL expressions on one column: no shuffle and no Python.

Defined cases: null stays null, text without such values is returned
unchanged, and values next to each other are handled one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# Days counted from 1900-01-01: 0001-01-01, the end of the first span and the start of the last one.
FIRST_DAY, EARLY_UNTIL, LATE_FROM = -693_595, -10 * 65536, 45 * 65536
# Rows and columns that hold exactly the days of the first and of the last span.
EARLY_GRID, LATE_GRID = (15, 2549), (128, 73)

# One pattern per kind, tried in this order at every place of the text. Runs
# are bounded or possessive, so long texts take linear time.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}+",
    "secret": r"(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}(?![A-Za-z0-9])"
              r"|(?i:password|passwd|secret|token|api_key) {0,2}[=:] {0,2}[\"']?[A-Za-z0-9_-]{8,128}+)",
    "phone": r"(?<![0-9+])(?:\+1[ .-]?\([0-9]{3}\) ?[0-9]{3}"
             r"|(?:\+?1[ .-]?)?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[2-9][0-9]{2})[ .-][0-9]{4}(?![0-9])",
    "date": r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9])(?:[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4}|[0-9]{13,19}+)(?![0-9])",
    "address": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
}
# All but the first two start with a digit, a bracket or a plus sign.
ANY = (f"(?=[AaPpSsTt]){KINDS['secret']}|(?=[0-9(+])(?:"
       + "|".join(KINDS[k] for k in ("phone", "date", "social", "card", "address")) + f")|{KINDS['email']}")
# What every such value contains; texts without it are passed on unread.
HINT = "[0-9@=:]"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def feistel(places: Column, key: str, rounds: int = ROUNDS) -> Column:
    """Permute ``places``, an array of (v: symbol, m: number of symbols possible there).

    The first half of the places and the rest are shifted in turn by a hash
    of the other half, so each half is changed ``rounds / 2`` times.
    """
    def step(state: Column, turn: Column) -> Column:
        half = F.floor(F.size(state) / 2)
        left = turn % 2 == 0
        other = F.array_join(F.transform(
            F.when(left, F.slice(state, half + 1, F.size(state))).otherwise(F.slice(state, F.lit(1), half)),
            lambda p: p["v"].cast("string")), ",")

        def shifted(digest: Column) -> Column:
            # Four hex digits of the hash per place; longer values hash on for each 16 places.
            def shift(i: Column) -> Column:
                more = F.sha2(F.concat(digest, F.floor(i / 16).cast("string")), 256)
                return F.conv(F.substring(F.when(i < 16, digest).otherwise(more),
                                          (i % 16 * 4 + 1).cast("int"), F.lit(4)), 16, 10).cast("int")
            return F.transform(state, lambda p, i: F.struct(
                F.when((i < half) == left, (p["v"] + shift(i)) % p["m"]).otherwise(p["v"]).alias("v"),
                p["m"].alias("m")))

        return _let(F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), other), 256), shifted)

    return F.aggregate(F.sequence(F.lit(0), F.lit(rounds - 1)), places, step)


def _place(value: Column, size: int | Column) -> Column:
    return F.struct(value.cast("int").alias("v"), (size if isinstance(size, Column) else F.lit(size)).cast("int").alias("m"))


def _permute_characters(text: Column, key: str, narrow: tuple[int, ...] = ()) -> Column:
    """Permute letters and digits of a text, each within its own kind; other characters stay.

    Digits whose position among the digits is in ``narrow`` stay among 2 to 9,
    as in area codes, or among 0 and 1: valid numbers stay valid, and no invalid
    one gets the pseudonym of a valid one.
    """
    chars = F.filter(F.split(text, ""), lambda c: c != "")

    def first(c: Column, i: Column) -> Column:
        base = (F.when(c.between("0", "9"), F.lit(48)).when(c.between("A", "Z"), F.lit(65))
                .when(c.between("a", "z"), F.lit(97)).otherwise(F.ascii(c)))
        return F.when(i.isin(*narrow) & (c >= "2"), F.lit(50)).otherwise(base) if narrow else base

    def size(c: Column, i: Column) -> Column:
        full = (F.when(c.between("0", "9"), F.lit(10))
                .when(c.between("A", "Z") | c.between("a", "z"), F.lit(26)).otherwise(F.lit(1)))
        return F.when(i.isin(*narrow), F.when(c >= "2", F.lit(8)).otherwise(F.lit(2))).otherwise(full) if narrow else full

    moved = feistel(F.transform(chars, lambda c, i: _place(F.ascii(c) - first(c, i), size(c, i))), key)
    return F.array_join(F.transform(F.arrays_zip(chars.alias("c"), moved.alias("p")),
                                    lambda z: F.when(z["p"]["m"] == 1, z["c"])
                                    .otherwise(F.char(z["p"]["v"] + F.when(z["p"]["m"] == 8, F.lit(50))
                                                      .when(z["c"].between("0", "9"), F.lit(48))
                                                      .when(z["c"].between("A", "Z"), F.lit(65))
                                                      .otherwise(F.lit(97))))), "")


def _fill(template: Column, digits: Column) -> Column:
    """Put ``digits``, in order, in place of the digits of ``template``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))
    return _let(digits, lambda d: F.aggregate(
        F.filter(F.split(template, ""), lambda c: c != ""), start,
        lambda s, c: F.when(c.between("0", "9"), F.struct(
            F.concat(s["out"], F.substring(d, s["next"], F.lit(1))).alias("out"), (s["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["next"].alias("next"))),
        lambda s: s["out"]))


def _check_digit(body: Column) -> Column:
    doubled = F.aggregate(
        F.filter(F.split(F.reverse(body), ""), lambda c: c != ""),
        F.struct(F.lit(0).alias("sum"), F.lit(2).alias("by")),
        lambda s, c: F.struct((s["sum"] + F.floor(c.cast("int") * s["by"] / 10).cast("int")
                               + c.cast("int") * s["by"] % 10).alias("sum"), (3 - s["by"]).alias("by")),
        lambda s: s["sum"])
    return ((10 - doubled % 10) % 10).cast("string")


def _card(value: Column, key: str) -> Column:
    """Keep a card's first digit, permute the others and set the check digit anew."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = F.concat(F.substring(digits, 1, 1),
                    _permute_characters(F.substring(digits, F.lit(2), F.length(digits) - 2), key))
    return F.when(F.call_function("luhn_check", digits),
                  _fill(value, _let(body, lambda b: F.concat(b, _check_digit(b))))).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Permute the day within its span of 65,536 days (179 years) counted from 1900.

    The first and the last span are shorter, since years run from 0001 to 9999.
    """
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit("1900-01-01").cast("date"))
    early, late = day < EARLY_UNTIL, day >= LATE_FROM
    start = F.when(early, FIRST_DAY).when(late, LATE_FROM).otherwise(F.floor(day / 65536) * 65536)
    rows, columns = (F.when(early, F.lit(e)).when(late, F.lit(l)).otherwise(F.lit(256)) for e, l in zip(EARLY_GRID, LATE_GRID))
    inside = day - start
    moved = feistel(F.array(_place(F.floor(inside / columns), rows), _place(inside % columns, columns)), key)
    new = F.date_add(F.lit("1900-01-01").cast("date"), (start + moved[0]["v"] * columns + moved[1]["v"]).cast("int"))
    return F.when(day >= FIRST_DAY, F.date_format(new, "yyyy-MM-dd")).otherwise(value)


def _address(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.")
    moved = feistel(F.transform(parts, lambda p: _place(p, 256)), key)
    return F.when(F.forall(parts, lambda p: p.cast("int") < 256),
                  F.array_join(F.transform(moved, lambda p: p["v"].cast("string")), ".")).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    digits = F.right(F.regexp_replace(value, "[^0-9]", ""), F.lit(10))
    country = F.regexp_extract(value, r"^(\+?1[ .-]?)?(?=[(2-9])", 1)
    return F.concat(country, _fill(F.substring(value, F.length(country) + 1, F.length(value)),
                                   _permute_characters(digits, key, narrow=(0, 3))))


def _after(value: Column, head: str, key: str) -> Column:
    """Permute what follows the part that ``head`` matches at the start."""
    kept = F.regexp_extract(value, head, 0)
    return F.concat(kept, _permute_characters(F.substring(value, F.length(kept) + 1, F.length(value)), key))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value."""
    is_a = lambda kind: F.regexp_like(value, F.lit(f"^(?:{KINDS[kind]})$"))
    name = F.regexp_extract(value, "^[^@]*", 0)
    return (F.when(is_a("email"), F.concat(_permute_characters(name, key),
                                           F.substring(value, F.length(name) + 1, F.length(value))))
            .when(is_a("secret"), _after(value, r"^(?:AKIA|[A-Za-z_]+ {0,2}[=:] {0,2}[\"']?)", key))
            .when(is_a("phone"), _phone(value, key))
            .when(is_a("date"), _date(value, key))
            .when(is_a("social"), _permute_characters(value, key))
            .when(is_a("card"), _card(value, key))
            .otherwise(_address(value, key)))


def pseudonymise(docs: DataFrame, key: str, column: str = "text", found: str | None = None) -> DataFrame:
    """Replace the personal values in ``column``; ``found`` names a
    column for the number of matches, invalid look-alikes included.

    All other columns and all rows stay as they are.
    """
    text = F.col(f"`{column}`")
    hinted = F.when(F.regexp_like(text, F.lit(HINT)), text)
    values = "_values"
    while values in docs.columns:
        values = f"_{values}"
    marked = docs.withColumn(values, F.regexp_extract_all(hinted, F.lit(ANY), F.lit(0)))
    some = F.size(values) > 0
    replaced = F.array_join(F.flatten(F.zip_with(
        F.split(text, ANY, -1), F.transform(values, lambda v: pseudonym(v, key)),
        lambda b, v: F.array(b, F.coalesce(v, F.lit(""))))), "")
    out = marked.withColumn(column, F.when(some, replaced).otherwise(text))
    if found is not None:
        out = out.withColumn(found, F.when(some, F.size(values)).otherwise(0))
    return out.drop(values)
