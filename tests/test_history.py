"""Entry histories and lookups by day against brute force, on made-up changes with nulls, ties and repeats."""

from __future__ import annotations

import datetime as dt
import random

from starmart.operators.history import as_of_join, version_history

DAY = dt.date(2020, 1, 1)
CHANGES = "id string, name string, place string, since date, told date"


def changes(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    day = lambda: DAY + dt.timedelta(days=rng.choice([rng.randrange(30), rng.randrange(4_000)]))
    rows = [(rng.choice(["a", "b", "b", "b", None]), rng.choice(["x", "X", None]), rng.choice(["p", None]), day(), day())
            for _ in range(400)]
    return rows + rows[:50] + [("c", None, None, None, DAY), ("d", None, None, DAY, None)]


def valid_entry(rows: list[tuple], key: str | None, day: dt.date) -> tuple | None:
    """What the last change up to the day says, and since when it has been so."""
    low = lambda v: (v is not None, v or "")
    entries = {}
    for r in sorted((r for r in rows if r[0] == key and r[0] and r[3]),
                    key=lambda r: (r[3], (r[4] is not None, r[4] or DAY), low(r[1]), low(r[2]))):
        entries[r[3]] = r[1:3]
    found = None
    for since in sorted(entries):
        if since <= day and (found is None or found[:2] != entries[since]):
            found = (*entries[since], since)
    return found


def test_each_fact_takes_the_version_of_its_day(spark):
    rows = changes(3)
    history = version_history(spark.createDataFrame(rows, CHANGES), "id", ["name", "place"], "since", "told")
    versions = history.collect()
    for key in "abd":
        own = sorted((r for r in versions if r["id"] == key), key=lambda r: r["valid_from"])
        assert [r["valid_to"] for r in own] == [r["valid_from"] - dt.timedelta(days=1) for r in own[1:]] + [None]
    days = [DAY + dt.timedelta(days=k) for k in range(-40, 6_000, 97)]
    facts = [(k, d, n) for k in ("a", "b", "c", "d", "e", None) for d in [*days, None] for n in range(2)]
    for slot_days in (7, 366):
        got = as_of_join(spark.createDataFrame(facts, "id string, day date, name_again int"), history, "id", "day",
                         ["name", "place", "valid_from"], slot_days).collect()
        assert len(got) == len(facts)
        for key, day, _, *found in got:
            expected = valid_entry(rows, key, day) if day else None
            assert tuple(found) == (expected or (None, None, None))


def test_no_changes_and_no_facts(spark):
    history = version_history(spark.createDataFrame([], CHANGES), "id", ["name", "place"], "since", "told")
    facts = spark.createDataFrame([("a", DAY)], "id string, day date")
    assert history.collect() == []
    assert [tuple(r) for r in as_of_join(facts, history, "id", "day", ["name"]).collect()] == [("a", DAY, None)]
    assert as_of_join(facts.limit(0), history, "id", "day", ["name"]).collect() == []
