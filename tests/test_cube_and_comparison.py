"""The market cube against counts on the fact, and differences of tables against pairing made-up rows by hand."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans.comparison import row_differences
from starmart.plans.cube import DIMENSIONS
from starmart.sources.store import star_for


def test_cube_agrees_with_the_fact_in_every_grouping(spark, data_root):
    folder = f"{data_root}/sf0.001"
    star, rows = star_for(spark, folder), jobs.market_cube(spark, folder).collect()
    fact = star.attributes("fact_enrollment", ["day", "region", "modality", "carrier_group", "contract_type", "carrier_id", "plan_code"]).collect()
    assert len({r["grouping"] for r in rows}) == 32
    for grouping in ("", "month", "region,modality", "month,carrier_group,contract_type", ",".join(DIMENSIONS)):
        names = [n for n in grouping.split(",") if n]
        lives, carriers, plans = Counter(), defaultdict(set), defaultdict(set)
        for r in fact:
            key = tuple(r["day" if n == "month" else n] for n in names)
            lives[key] += r["lives"]
            carriers[key].add(r["carrier_id"])
            plans[key].add(r["plan_code"])
        found = {tuple(r[n] for n in names): r for r in rows if r["grouping"] == grouping}
        assert {k: (r["lives"], r["carriers"]) for k, r in found.items()} == {k: (n, len(carriers[k])) for k, n in lives.items()}
        assert all(abs(r["plans"] - len(plans[k])) <= max(1, 0.05 * len(plans[k])) for k, r in found.items())
        assert all(r[n] is None for r in found.values() for n in DIMENSIONS if n not in names)


def test_rows_pair_one_to_one(spark):
    rng = random.Random(5)
    rows = lambda n: [(rng.choice(["a", "b", "c", None]), rng.choice([1, 2, None])) for _ in range(n)]
    for before, after in ((rows(40), rows(25)), (rows(5), rows(30)), ([], rows(3)), (rows(3), [])):
        frame = lambda r: spark.createDataFrame(r, "id string, v int")
        got = Counter()
        for r in row_differences(frame(before), frame(after), ["id"]).collect():
            got[r["kind"], r["side"]] += r["n"]
        same = Counter(before) & Counter(after)
        left, right = (Counter(k for k, _ in (Counter(side) - same).elements()) for side in (before, after))
        changed = sum((left & right).values())
        expected = {("same", None): sum(same.values()), ("changed", "before"): changed, ("changed", "after"): changed,
                    ("removed", "before"): sum((left - right).values()), ("added", "after"): sum((right - left).values())}
        assert got == Counter({k: n for k, n in expected.items() if n})


def test_comparison_adds_up(spark, data_root):
    rows = {r["table_name"]: r for r in jobs.compare_published_stars(spark, f"{data_root}/sf0.001").collect()}
    assert len(rows) == 7 and rows["fact_enrollment"]["added"] > 0 and rows["fact_ledger"]["added"] > 0
    for name, table in star_for(spark, f"{data_root}/sf0.001").tables().items():
        r = rows[name]
        assert r["rows_before"] == r["same"] + r["changed"] + r["removed"]
        assert r["rows_after"] == r["same"] + r["changed"] + r["added"] == table.agg(F.count(F.lit(1))).first()[0]
