"""Recognize known customers in newly typed-in records, despite typing errors and missing fields.

This is probabilistic record linkage.  A record is compared only with known customers that share a key
with it: an email or phone, a part of one, or names with city and age.  Each pair gets a level of agreement per field.
Expectation maximization then learns from all pairs, without examples, how often each level occurs among
pairs of one person and among others.  The levels' log ratios are the fields' weights, and their sum gives the
probability that both rows are one person.  A field that is missing on either side says nothing.

A key that very many known customers hold (a shop's own phone number, a test email) is narrowed by the
names.  If more than ``max_holders`` still hold it, it tells nobody apart and is not used; the other keys remain.

Defined results: every record gives one row, with a null match if no known customer is probable enough; among equally
probable ones the smallest id is taken.  Ids are never compared.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.contact import normalize_email, standard_phone
from ..functions.text import strip_ws
from ..session import written

# Fields with the number of their levels of agreement, 0 meaning different.
LEVELS = {"name": 3, "email": 3, "phone": 3, "city": 2, "age": 2, "gender": 2}


@dataclass(frozen=True)
class LinkWeights:
    """What each level of agreement tells: log ratios per field and level, and the log odds before any comparison."""

    fields: dict[str, list[float]]
    prior: float

    def probability(self) -> Column:
        """The probability that a pair with the columns of ``LEVELS`` is one person."""
        odds = F.lit(self.prior)
        for name, weights in self.fields.items():
            odds = odds + F.coalesce(F.get(F.array(*map(F.lit, weights)), F.col(name)), F.lit(0.0))
        return 1 / (1 + F.exp(-odds))


def _known_text(column: Column) -> Column:
    text = F.lower(column)
    return F.when(text != "", text)


def comparable(rows: DataFrame, key: str, country_code: str = "91") -> DataFrame:
    """``id`` and a struct ``p`` of the normalized fields that linkage compares."""
    first, last = _known_text(strip_ws("first_name")), _known_text(strip_ws("last_name"))
    email = normalize_email("email")
    fields = {
        "name": F.concat(first, F.lit(" "), last),
        "swapped": F.concat(last, F.lit(" "), first),
        "email": F.when(email.contains("@"), email),
        "phone": standard_phone("phone", country_code),
        "city": _known_text(strip_ws("city")),
        "age": F.when(F.col("age").between(1, 120), F.col("age")),
        "gender": _known_text(strip_ws("gender")),
    }
    return rows.select(F.col(key).alias("id"), F.struct(*[c.alias(n) for n, c in fields.items()]).alias("p"))


def _with_keys(rows: DataFrame) -> DataFrame:
    """One row per key that ``rows`` can be found by; each key survives errors in the other fields or parts."""
    p = F.col("p")
    names = F.least(p["name"], p["swapped"])
    user = F.substring_index(p["email"], "@", 1)
    half = F.floor(F.length(user) / 2).cast("int")
    keys = {
        "email": p["email"],
        "email end": F.when(half >= 4, F.substring(p["email"], half + 1, F.length(p["email"]))),
        "phone": p["phone"],
        "phone start": F.expr("left(p.phone, length(p.phone) - 3)"),
        "phone end": F.expr("right(p.phone, 7)"),
        "person": F.concat_ws("|", names, p["city"], p["age"]),
    }
    keys["person"] = F.when(names.isNotNull() & (p["city"].isNotNull() | p["age"].isNotNull()), keys["person"])
    tagged = F.array_compact(F.array(*[F.concat(F.lit(f"{kind}:"), value) for kind, value in keys.items()]))
    return rows.select("id", "p", names.alias("names"), F.explode(tagged).alias("key"))


def _narrowed(rows: DataFrame, crowded: DataFrame) -> DataFrame:
    """``rows`` with the names added to each key in ``crowded``."""
    found = rows.join(crowded, "key", "left")
    return found.withColumn("key", F.when(F.col("holders").isNull(), F.col("key")).otherwise(F.concat("key", F.lit("|"), "names"))).drop("holders")


def _crowded(keys: DataFrame, max_holders: int) -> DataFrame:
    holders = keys.groupBy("key").agg(F.count(F.lit(1)).alias("holders"))
    return written(holders.where(F.col("holders") > max_holders), "crowded-keys")


def _levels(a: Column, b: Column) -> dict[str, Column]:
    """The level of agreement of each field, null where one side lacks it."""

    def level(known: Column, equal: Column, close: Column | None = None) -> Column:
        found = F.when(known.isNull(), None).when(equal, 1 if close is None else 2)
        return (found if close is None else found.when(close, 1)).otherwise(0)

    def near(x: Column, y: Column, errors: int) -> Column:
        return F.levenshtein(x, y, errors) >= 0

    def both(field: str) -> Column:
        return a[field] == b[field]

    return {
        "name": level(both("name"), both("name") | (a["swapped"] == b["name"]), near(a["name"], b["name"], 2) | near(a["swapped"], b["name"], 2)),
        "email": level(both("email"), both("email"), near(a["email"], b["email"], 2)),
        "phone": level(both("phone"), both("phone"), near(a["phone"], b["phone"], 1)),
        **{field: level(both(field), both(field)) for field in ("city", "age", "gender")},
    }


def candidate_pairs(records: DataFrame, known: DataFrame, max_holders: int = 200) -> DataFrame:
    """``record, candidate`` and the levels of agreement, for rows of :func:`comparable` that share a key."""
    record_keys, known_keys = _with_keys(records), _with_keys(known)
    crowded = _crowded(known_keys, max_holders)
    record_keys, known_keys = _narrowed(record_keys, crowded), _narrowed(known_keys, crowded)
    record_keys = record_keys.join(_crowded(known_keys, max_holders).select("key"), "key", "left_anti")
    pairs = record_keys.select("key", F.col("id").alias("record"), F.col("p").alias("a")).join(
        known_keys.select("key", F.col("id").alias("candidate"), F.col("p").alias("b")), "key"
    )
    levels = [c.cast("int").alias(n) for n, c in _levels(F.col("a"), F.col("b")).items()]
    return pairs.select("record", "candidate", *levels).distinct()


def learn_weights(pairs: DataFrame, rounds: int = 200) -> LinkWeights:
    """Fit the weights to all ``pairs`` by expectation maximization.

    Spark counts the combinations of levels, of which there are below 2,000 at any number of pairs.
    """
    counts = [(tuple(r)[:-1], r["n"]) for r in pairs.groupBy(*LEVELS).agg(F.count(F.lit(1)).alias("n")).collect()]
    same = {f: [0.1 / (n - 1)] * (n - 1) + [0.9] for f, n in LEVELS.items()}
    other = {f: [0.9] + [0.1 / (n - 1)] * (n - 1) for f, n in LEVELS.items()}
    share = 0.2

    def weights() -> LinkWeights:
        ratios = {f: [math.log(s / o) for s, o in zip(same[f], other[f], strict=True)] for f in LEVELS}
        return LinkWeights(ratios, math.log(share / (1 - share)))

    for _ in range(rounds):
        found, before = weights(), share
        # One tenth of a pair is added to each level, so that no level is impossible.
        same = {f: [0.1] * n for f, n in LEVELS.items()}
        other = {f: [0.1] * n for f, n in LEVELS.items()}
        matched = total = 0.0
        for levels, n in counts:
            odds = found.prior + sum(found.fields[f][v] for f, v in zip(LEVELS, levels, strict=True) if v is not None)
            p = 1 / (1 + math.exp(-odds))
            matched, total = matched + n * p, total + n
            for f, v in zip(LEVELS, levels, strict=True):
                if v is not None:
                    same[f][v] += n * p
                    other[f][v] += n * (1 - p)
        for side in (same, other):
            for f, values in side.items():
                side[f] = [v / sum(values) for v in values]
        share = (matched + 0.1) / (total + 0.2)
        if abs(share - before) < 1e-9:
            break
    return weights()


def match_customers(
    records: DataFrame,
    known: DataFrame,
    record_key: str = "record_id",
    known_key: str = "customer_id",
    min_probability: float = 0.9,
    weights: LinkWeights | None = None,
) -> DataFrame:
    """``record_id, match_id, probability`` for every row of ``records``.

    Without ``weights`` they are learned from these records; pass those of an earlier, larger batch to match a few.
    """
    pairs = written(candidate_pairs(comparable(records, record_key), comparable(known, known_key)), "candidate-pairs")
    scored = pairs.withColumn("probability", (weights or learn_weights(pairs)).probability())
    order = F.struct(-F.col("probability"), F.col("candidate"))
    best = scored.where(F.col("probability") >= min_probability).groupBy("record").agg(F.min(order).alias("best"))
    best = best.select(F.col("record").alias(record_key), F.col("best.candidate").alias("match_id"), (-F.col("best.col1")).alias("probability"))
    return records.select(record_key).join(best, record_key, "left")
