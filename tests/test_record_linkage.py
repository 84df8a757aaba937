"""Recognizing known customers; all people here are made up."""

from shoplens.plans import record_linkage as rl

COLUMNS = "id long, first_name string, last_name string, email string, phone string, gender string, age long, city string"
FIRST = "Asha Bela Chand Dev Esha Farid Gita Hari Indu Jatin".split()
LAST = "Raomani Sengupta Tivekar Upadhya Varmani Wadkari Yadavan Zaverin".split()


def person(i, shared_phone=None):
    first, last = FIRST[i * 7 % 10], LAST[i * 3 % 8]
    phone = shared_phone or f"9{i * 7_654_321 % 10**9:09d}"
    return [i, first, last, f"{first}.{last}{i * 37 % 9973:04d}@example.net", phone, "MF"[i % 2], 20 + i * 11 % 60, f"City{i * 13 % 17}"]


def typo(i):
    """A new record of person ``i`` with other errors for each ``i``."""
    row = person(i)
    if i % 3 == 0:
        row[1], row[2], row[3] = row[2], row[1], None
    elif i % 3 == 1:
        row[3], row[4] = row[3][0] + row[3][2:], row[4][:-1] + "x"
    else:
        row[2], row[4], row[7] = row[2][:3] + row[2][4:], None, None
    row[0] = 10_000 + i
    return row


def match(spark, records, known, **options):
    found = rl.match_customers(spark.createDataFrame(records, COLUMNS), spark.createDataFrame(known, COLUMNS), "id", "id", **options)
    return {r.id - 10_000: r.match_id for r in found.collect()}


def test_finds_misspelt_customers_and_no_others(spark):
    known = [person(i) for i in range(600) if i % 2]
    records = [typo(i) for i in range(300)] + [[10_999, *[None] * 7]]
    got = match(spark, records, known)
    assert len(got) == 301 and got[999] is None
    matched = {i: m for i, m in got.items() if m is not None}
    assert sum(i == m for i, m in matched.items()) >= 0.97 * len(matched)
    assert sum(got[i] == i for i in range(1, 300, 2)) >= 0.95 * 150


def test_a_number_that_many_share_tells_nobody_apart(spark):
    known = spark.createDataFrame([person(i, "9000000000") for i in range(500)], COLUMNS)
    records = spark.createDataFrame([[10_003, *person(3, "9000000000")[1:]]], COLUMNS)
    pairs = rl.candidate_pairs(rl.comparable(records, "id"), rl.comparable(known, "id"), max_holders=5)
    assert 1 <= pairs.count() < 10 and pairs.where("candidate = 3").count() == 1


def test_learnt_weights_serve_few_records(spark):
    known = [person(i) for i in range(400)]
    frames = [spark.createDataFrame(rows, COLUMNS) for rows in ([typo(i) for i in range(0, 400, 2)], known)]
    weights = rl.learn_weights(rl.candidate_pairs(*(rl.comparable(f, "id") for f in frames)))
    assert all(w[-1] > w[0] for w in weights.fields.values())
    assert match(spark, [typo(31)], known, weights=weights) == {31: 31}
    assert match(spark, [], known, weights=weights) == {}
