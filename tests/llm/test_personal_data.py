"""Personal data: fixed formats against plain patterns, and identifiers found by context (all values made up)."""

import hashlib
import random
import re

from shoplens.llm import personal_data as pd
from tests.llm.rows import documents

PLAIN = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and pd._luhn(d)),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
]


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, (p, ok) in enumerate(PLAIN) for m in re.finditer(p, text) if ok(m[0])]


def test_spans_equal_the_plain_patterns():
    rng = random.Random(3)
    pools = ["0123456789", "01.", "+ ()-.5", "ab@._-", "a@b.c ", "49  -", "é\U0001f600"]
    for _ in range(20_000):
        text = "".join(rng.choice(rng.choice(pools)) for _ in range(rng.randrange(60)))
        assert pd.fixed_spans(text) == plain_spans(text)


def test_each_kind_has_its_own_count(spark):
    rows = [
        (1, "a@b.example c@d.example e@f.example 10.0.0.1", "en", "a"),
        (2, "10.0.0.1 10.0.0.2 and +1 555 010 1234", "en", "a"),
        (3, "card 4111 1111 1111 1111", "en", "a"),
        (4, None, "en", "a"),
    ]
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in pd.find_personal_data(documents(spark, rows)).collect()}
    assert got == {1: (3, 1, 0, 0), 2: (0, 2, 0, 1), 3: (0, 0, 1, 0), 4: (0, 0, 0, 0)}


def test_very_long_runs_take_linear_time():
    assert pd.fixed_spans("a" * 2_000_000 + "1" * 2_000_000 + "." * 100_000) == []


def test_patterns_discover_unseen_identifiers(spark):
    people = ["mia", "tom", "ada", "lee", "kim", "zoe"]
    rows = [(i, f"please write to me at {p}@mail.example.com today", "en", "a") for i, p in enumerate(people)]
    rows += [(10, "please write to me at bob@localhost today", "en", "a"), (11, "released as version 2024.10 today", "en", "a")]
    rows += [(12, None, None, None), (13, "", "en", "a"), (0, rows[0][1], "en", "a")]
    got = {r.doc_id: r for r in pd.find_personal_data(documents(spark, rows, "spans")).collect()}
    assert len(got) == 10
    assert got[10].spans == "email:22:35" and (got[10].n_email, got[10].n_discovered) == (0, 1)
    assert got[11].spans == got[12].spans == got[13].spans == ""
    assert got[0].spans == "email:22:42" and got[0].base_sha256 == hashlib.sha256(b"email:22:42").hexdigest()
    clean = {r.doc_id: r.text for r in pd.redact_personal_data(documents(spark, rows)).collect()}
    assert clean[10] == clean[0] == "please write to me at <email> today" and clean[12] is None and clean[11] == rows[7][1]


def test_digit_groups_are_one_mention():
    def unknown(text):
        return [text[s:e] for k, s, e, *_ in pd.mentions(text, pd.fixed_spans(text)) if k < 0]

    assert unknown("call me on (555) 123-4567, or (555 123 4567) at home") == ["(555) 123-4567", "555 123 4567"]
    assert unknown("card 4111 1111 1111 1112 (expired)") == ["4111 1111 1111 1112"]
    assert unknown("id AB-1234-x, room 12 or 7b 2024.") == ["AB-1234-x", "2024"]
    assert unknown("12 +1 555 123 4567 8901") == []  # the format takes all but the first number
    assert unknown("1234 a@b.c 5678") == ["1234", "5678"]
    assert unknown("1000 " * 9) == ["1000 1000 1000 1000", "1000 1000 1000 1000", "1000"]
    assert unknown("(1234") == ["1234"] and unknown("((") == [] and unknown("5") == []


def test_context_words_are_never_cut():
    long = "x" * 500
    text = f"{long} is 12345 {long}y"
    assert pd.mentions(text, [])[0][4] == [f"before {long} is", f"around is {long}y"]


def test_unusual_phone_numbers_are_found_by_their_context(spark):
    rows = [(i, f"you can call me at +1 555 010 {1000 + i} after work", "en", "a") for i in range(6)]
    rows.append((9, "you can call me at (555) 123-4567 after work", "en", "a"))
    clean = {r.doc_id: r.text for r in pd.redact_personal_data(documents(spark, rows)).collect()}
    assert set(clean.values()) == {"you can call me at <phone> after work"}


def test_no_rows(spark):
    assert pd.find_personal_data(documents(spark, [])).count() == 0
    assert pd.redact_personal_data(documents(spark, [])).count() == 0


def test_overlapping_spans_become_one():
    assert pd.redact("call 12345 now", [(2, 5, 10), (3, 7, 12)]) == "call <card>ow"
