"""Personal data: fixed formats, plus identifiers found by bootstrapped lexical patterns.

Four kinds have a fixed format: emails, IP addresses, payment cards and phone numbers.
Their matches seed a search for identifiers that the formats miss (a number in an unusual
notation, an address without a domain ending):

1. Every mention of an identifier, a seed or anything else that looks like one, gives
   lexical patterns: its two words to the left, and its neighbours on both sides.  Neighbouring
   groups of digits, as in a phone number with its area code in brackets, are one mention.
2. Patterns and instances form a graph.  A pattern scores the share of its instances
   believed to be of a kind; an instance is believed as far as its patterns score
   (noisy or).  Spark repeats both steps a fixed number of times.
3. Mentions in the context of a high-scoring pattern with enough distinct seeds get the
   pattern's kind.

Discovered spans add to the fixed ones and never replace or overlap them.  Positions are
code points with exclusive ends.

Defined results: a null text counts as empty and has no spans; repeated rows give repeated
results; an empty table gives no rows.  Only the key and text columns are read, so other
columns may have any name.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import written
from .batches import short_batches

KINDS = ("email", "ip", "card", "phone")

MARKS = re.compile(r"[0-9@]")
NUMERIC = re.compile(r"[0-9+][0-9 ().+-]*")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"\S+")
WRAPPING = "\"'`()[]{}<>.,;:!?*#|"
DIGIT_GROUP = re.compile(r"[+(]*[0-9]+(?:[()./-]+[0-9]+)*\)?")
MOST_DIGITS = 19
CONTEXT_CHARS = 80  # looked at first; more if a word is longer

SPANS = "array<struct<kind:int,start:int,stop:int>>"
MENTIONS = "array<struct<kind:int,start:int,stop:int,instance:string,patterns:array<string>>>"


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Walks left from each ``@``, so that long words cost linear time."""
    end = 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            end = match.end()
            yield start, end


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind number, start, end)`` of all matches of the four formats, by kind and start.

    Each kind takes its leftmost matches that do not overlap; one that fails its check
    (IP parts up to 255, 13 to 19 card digits with a valid check digit, 9 to 15 phone
    digits) is dropped and its text is not searched again.
    """
    if not MARKS.search(text):
        return []
    found = [(0, s, e) for s, e in _emails(text)]
    for area in NUMERIC.finditer(text):
        if area.end() - area.start() < 7:
            continue
        for m in IP.finditer(text, area.start(), area.end()):
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
                found.append((1, m.start(), m.end()))
        for m in CARD.finditer(text, area.start(), area.end()):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, m.start(), m.end()))
        for m in PHONE.finditer(text, area.start(), area.end()):
            if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                found.append((3, m.start(), m.end()))
    return sorted(found)


def spans_text(spans: Iterable[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


def _words_before(text: str, start: int) -> list[str]:
    """The two words before ``start``, however long they are."""
    size = CONTEXT_CHARS
    while True:
        words = text[max(0, start - size) : start].lower().split()
        if len(words) > 2 or size >= start:
            return words[-2:]
        size *= 4


def _word_after(text: str, end: int) -> str | None:
    size = CONTEXT_CHARS
    while True:
        words = text[end : end + size].lower().split()
        if len(words) > 1 or end + size >= len(text):
            return words[0] if words else None
        size *= 4


def _patterns(text: str, start: int, end: int) -> list[str]:
    left, right = _words_before(text, start), _word_after(text, end)
    found = []
    if len(left) == 2:
        found.append("before " + " ".join(left))
    if left and right:
        found.append(f"around {left[-1]} {right}")
    return found


def _digit_groups(text: str, start: int, limit: int) -> int:
    """The end of the digit groups from ``start`` on, joined by single spaces or hyphens, or ``start`` if there are none.

    They end before ``limit`` and hold no more digits than the longest format, so a table's numbers aren't one identifier.
    """
    end, at, digits = start, start, 0
    while (group := DIGIT_GROUP.match(text, at, limit)) and (group.end() == len(text) or not text[group.end()].isalnum()):
        digits += sum("0" <= c <= "9" for c in group[0])
        if digits > MOST_DIGITS:
            break
        end = group.end()
        if text[end : end + 1] not in (" ", "-"):
            break
        at = end + 1
    return end


def mentions(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int, str, list[str]]]:
    """Seeds (with their kind) and whatever looks like an identifier outside them (kind -1), with their patterns.

    That is a word with an ``@``, or a word or a run of neighbouring digit groups with at least four digits.
    """
    found = [(k, s, e, text[s:e].lower(), _patterns(text, s, e)) for k, s, e in spans]
    taken = sorted((s, e) for _, s, e in spans)
    at = end = i = 0
    while mark := MARKS.search(text, at):
        start = mark.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        end = TOKEN.match(text, start).end()
        word = text[start:end]
        s = start + len(word) - len(word.lstrip(WRAPPING))
        e = s + len(word.strip(WRAPPING))
        while i < len(taken) and taken[i][1] <= s:
            i += 1
        first = s - 1 if s > start and text[s - 1] == "(" and ")" in text[s:end] else s
        groups_end = _digit_groups(text, first, taken[i][0] if i < len(taken) else len(text))
        if groups_end >= e:
            s, e = first, groups_end
            s += text[s] == "(" and ")" not in text[s:e]
            e -= text[e - 1] == ")" and "(" not in text[s:e]
            end = max(end, e)
        at = end
        if (i == len(taken) or taken[i][0] >= e) and ("@" in text[s:e] or sum("0" <= c <= "9" for c in text[s:e]) >= 4):
            found.append((-1, s, e, text[s:e].lower(), _patterns(text, s, e)))
    return found


def _scan(docs: DataFrame, text: str, key: str) -> DataFrame:
    """One row per document: ``key, text_hash``, counts, digest, fixed spans and mentions."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            spans, seen, digests = [], [], []
            for t in batch.column(2):
                t = t.as_py() or ""
                own = fixed_spans(t)
                spans.append(own)
                seen.append(mentions(t, own) if own or MARKS.search(t) else [])
                digests.append(hashlib.sha256(spans_text(own).encode()).hexdigest())
            span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())])
            mention = pa.struct([*span, ("instance", pa.string()), ("patterns", pa.list_(pa.string()))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(digests, pa.string()), pa.array(spans, pa.list_(span)),
                 pa.array(seen, pa.list_(mention))],
                names=["key", "text_hash", "base_sha256", "base", "mentions"],
            )

    rows = _identified(docs, text, key).select("key", "text_hash", F.col("body").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, text_hash long, base_sha256 string, base {SPANS}, mentions {MENTIONS}"
    return written(rows.mapInArrow(scan, schema), "personal-data")


def _identified(docs: DataFrame, text: str, key: str) -> DataFrame:
    """Rows are told apart by key and text, so repeated rows simply share their spans."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return docs.select(F.col(key).alias("key"), F.xxhash64(body).alias("text_hash"), body.alias("body"))


def score_patterns(seen: DataFrame, rounds: int, min_seeds: int) -> DataFrame:
    """``pattern, kind, score`` after ``rounds`` exchanges of belief between patterns and instances.

    ``seen`` has one row per distinct ``pattern, instance, kind``; kind -1 stands for unknown.
    """
    edges = seen.select("pattern", "instance").distinct()
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_seeds)
    edges = written(edges.join(sizes, "pattern"), "pattern-graph")
    seeds = seen.where("kind >= 0").select("instance", "kind", F.lit(1.0).alias("belief")).distinct()
    beliefs = seeds
    scores = None
    for turn in range(rounds):
        scores = (
            edges.join(beliefs, "instance")
            .groupBy("pattern", "kind")
            .agg((F.sum("belief") / (F.first("size") + 0.5)).alias("score"), F.sum("belief").alias("support"))
            .where(F.col("support") >= min_seeds)
            .drop("support")
        )
        scores = written(scores, "pattern-scores")
        if turn < rounds - 1:
            learned = (
                edges.join(scores, "pattern")
                .groupBy("instance", "kind")
                .agg((1 - F.exp(F.sum(F.log1p(-F.least("score", F.lit(0.999)))))).alias("belief"))
            )
            beliefs = seeds.union(learned).groupBy("instance", "kind").agg(F.max("belief").alias("belief"))
    return scores


def _discovered(scanned: DataFrame, rounds: int, min_seeds: int, min_score: float) -> DataFrame:
    """``__key, __text_hash, __found``: spans added by high-confidence patterns, for rows that have any."""
    each = scanned.select("key", "text_hash", F.explode("mentions").alias("m")).select("key", "text_hash", "m.*")
    placed = each.withColumn("pattern", F.explode("patterns")).drop("patterns")
    scores = score_patterns(placed.select("pattern", "instance", "kind").distinct(), rounds, min_seeds)
    trusted = scores.where(F.col("score") >= min_score)
    best = trusted.groupBy("pattern").agg(F.max(F.struct("score", -F.col("kind"))).alias("best"))
    best = best.select("pattern", "best")
    return (
        placed.where("kind < 0")
        .join(best, "pattern")
        .groupBy("key", "text_hash", "start", "stop")
        .agg(F.max("best").alias("best"))
        .groupBy("key", "text_hash")
        .agg(F.collect_list(F.struct((-F.col("best.col2")).cast("int").alias("kind"), "start", "stop")).alias("__found"))
        .withColumnsRenamed({"key": "__key", "text_hash": "__text_hash"})
    )


def _count_of(spans: str, kind: int) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    rounds: int = 3,
    min_seeds: int = 3,
    min_score: float = 0.7,
) -> DataFrame:
    """``key, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_discovered`` per row of ``docs``.

    The counts and the digest cover the fixed formats; ``spans`` lists all spans as
    ``kind:start:end``, ordered by kind (as listed) and start, comma-joined.
    """
    scanned = _scan(docs, text, key)
    extra = _discovered(scanned, rounds, min_seeds, min_score)
    same = F.col("key").eqNullSafe(F.col("__key")) & (F.col("text_hash") == F.col("__text_hash"))
    rows = scanned.drop("mentions").join(extra, same, "left")
    rows = rows.withColumn("found", F.coalesce("__found", F.array().cast(SPANS)))
    names = F.array(*[F.lit(k) for k in KINDS])
    every = F.array_sort(F.concat("base", "found"))
    counts = [_count_of("base", i).alias(f"n_{k}") for i, k in enumerate(KINDS)]
    label = F.transform(every, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"]))
    return rows.select(
        F.col("key").alias(key), *counts, "base_sha256", F.array_join(label, ",").alias("spans"),
        F.size("found").cast("long").alias("n_discovered"),
    )


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, at = [], 0
    for s, e, k in sorted((s, -e, k) for k, s, e in spans):
        e = -e
        if s >= at:
            parts += [text[at:s], f"<{KINDS[k]}>"]
        at = max(at, e)
    return "".join([*parts, text[at:]])


def redact_personal_data(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    rounds: int = 3,
    min_seeds: int = 3,
    min_score: float = 0.7,
) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind; other columns stay as they are.

    A null text stays null.
    """
    extra = _discovered(_scan(docs, text, key), rounds, min_seeds, min_score)
    body_hash = F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit("")))
    same = F.col(key).eqNullSafe(F.col("__key")) & (body_hash == F.col("__text_hash"))
    joined = docs.join(extra, same, "left").drop("__key", "__text_hash")
    place = docs.columns.index(text)

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in short_batches(batches):
            clean = []
            for t, more in zip(batch.column(place).to_pylist(), batch.column(batch.num_columns - 1).to_pylist(), strict=True):
                spans = fixed_spans(t) if t else []
                spans += [(x["kind"], x["start"], x["stop"]) for x in more or []]
                clean.append(redact(t, spans) if spans else t)
            columns = batch.columns[:-1]
            columns[place] = pa.array(clean, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(list(batch.schema)[:-1]))

    return joined.mapInArrow(replace, docs.schema)
