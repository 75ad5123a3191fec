"""Operators on small rows built here, checked against brute-force Python."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.functions.columns import (exact_ratio_at_least, fill_blank, format_percent,
                                        pad_left, parse_comma_decimal, safe_ratio, title_case)
from starmart.operators.hierarchy import flatten_hierarchy, keep_leaves
from starmart.operators.keys import assign_keys
from starmart.operators.scoped import restrict

from helpers import assert_same_rows

D1 = datetime.date(2024, 1, 1)
D2 = datetime.date(2024, 2, 1)

# (carrier, period, code, closing): skipped levels, repeated rows, NULL keys,
# codes holding LIKE wildcards, and a code that is a parent for one carrier only.
LEDGER = [
    ("A", D1, "3", 10), ("A", D1, "31", 4), ("A", D1, "3111", 6), ("A", D1, "3111", 6),
    ("A", D1, "4", 1), ("A", D2, "3", 7), ("B", D1, "31", 2), ("B", D1, "3", 2),
    ("A", D1, None, 5), (None, D1, "3", 9), ("A", None, "3", 3), ("A", D1, "3_", 1),
    ("A", D1, "3%", 1), ("A", D1, "", 8), ("C", D1, "", 1), ("C", D1, "5", 1),
]


def brute_leaves(rows):
    out = []
    for c, p, code, v in rows:
        dropped = c is not None and p is not None and code is not None and any(
            c2 == c and p2 == p and code2 is not None and len(code2) > len(code)
            and code2.startswith(code)
            for c2, p2, code2, _ in rows)
        if not dropped:
            out.append((c, p, code, v))
    return out


def test_keep_leaves_matches_brute_force(spark):
    df = spark.createDataFrame(LEDGER, "carrier string, period date, code string, closing int")
    got = keep_leaves(df, "code", ["carrier", "period"])
    assert got.columns == df.columns
    assert_same_rows(brute_leaves(LEDGER), got.collect())


def test_keep_leaves_on_one_hot_group(spark):
    # One carrier and period holding every row: a deep chain plus many siblings.
    rows = [("A", D1, "9" * n, n) for n in range(1, 30)]
    rows += [("A", D1, f"1{i:04d}", i) for i in range(400)] + [("A", D1, "1", 0)]
    df = spark.createDataFrame(rows, "carrier string, period date, code string, closing int")
    assert_same_rows(brute_leaves(rows), keep_leaves(df, "code", ["carrier", "period"]).collect())


def test_parents_are_not_sent_whole_to_every_task(spark):
    df = spark.createDataFrame(LEDGER, "carrier string, period date, code string, closing int")
    plan = keep_leaves(df, "code", ["carrier", "period"])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_assign_keys_is_gap_free_and_ordered_across_buckets(spark):
    rows = [(i % 37, None if i % 11 == 0 else f"n{i % 13}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "a int, b string, c int")
    keyed = assign_keys(df, ["a", "b", "c"], "sk", rows_per_bucket=150)
    got = sorted(keyed.collect(), key=lambda r: r["sk"])
    assert [r["sk"] for r in got] == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or "", r[2]))
    assert [(r["a"], r["b"], r["c"]) for r in got] == expected
    assert keyed.columns == ["sk", "a", "b", "c"]


def test_assign_keys_agrees_with_row_number(spark):
    rows = [(f"k{i % 7}", None if i % 5 == 0 else i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v int").distinct()
    ours = assign_keys(df, ["k", "v"], "sk", rows_per_bucket=10)
    window = Window.orderBy(F.col("k").asc_nulls_last(), F.col("v").asc_nulls_last())
    theirs = df.select(F.row_number().over(window).cast("long").alias("sk"), "k", "v")
    assert_same_rows(theirs.collect(), ours.collect())


def test_flatten_hierarchy_left_joins_each_level(spark):
    accounts = spark.createDataFrame(
        [("3", "Receita"), ("31", "Contraprestação"), ("3111", "Planos"), ("41", "Eventos"),
         ("4", "Despesa"), ("4", "Despesa Dupla")], "code string, label string")
    got = flatten_hierarchy(accounts, "code", "label", widths=(1, 2))
    by_code = {}
    for r in got.collect():
        by_code.setdefault(r["code"], []).append((r["level_1"], r["level_2"]))
    assert by_code["3111"] == [("Receita", "Contraprestação")]
    # A code shorter than the width is its own ancestor at that level.
    assert by_code["3"] == [("Receita", "Receita")]
    assert sorted(by_code["41"]) == [("Despesa", "Eventos"), ("Despesa Dupla", "Eventos")]
    # Two labels for "4": both of its rows repeat once per label at each level.
    assert len(by_code["4"]) == 8
    assert "4111" not in by_code


def test_column_functions(spark):
    df = spark.createDataFrame(
        [("  são  PAULO d'oeste ", "1,005", "7", Decimal("0.99"), Decimal("1.10")),
         (None, None, None, None, Decimal("0")),
         ("   ", "-12,345", "1234567", Decimal("-5"), Decimal("-5.00")),
         ("a", "0,00", "", Decimal("1"), None)],
        "name string, amount string, code string, num decimal(10,2), den decimal(10,2)")
    got = df.select(
        title_case("name").alias("t"), fill_blank("name", "Não Informado").alias("f"),
        parse_comma_decimal("amount").alias("d"), pad_left("code", 6).alias("p"),
        safe_ratio("num", "den").alias("r"),
        exact_ratio_at_least("num", "den", "0.9").alias("critical"),
        format_percent(safe_ratio("num", "den")).alias("pct")).collect()
    assert [r["t"] for r in got] == ["São  Paulo D'oeste", None, "", "A"]
    assert [r["f"] for r in got] == ["  são  PAULO d'oeste ", "Não Informado", "Não Informado", "a"]
    assert [r["d"] for r in got] == [Decimal("1.01"), None, Decimal("-12.35"), Decimal("0.00")]
    assert [r["p"] for r in got] == ["000007", None, "1234567", "000000"]
    assert got[0]["critical"] is True and got[1]["critical"] is None
    assert got[2]["critical"] is True and got[3]["critical"] is None
    assert got[0]["pct"] == "90.00%" and got[1]["pct"] is None and got[2]["pct"] == "100.00%"


def test_restrict_admits_null_only_when_asked(spark):
    df = spark.createDataFrame([("N",), ("S",), (None,)], "region string")
    assert sorted(r[0] for r in restrict(df, {"region": ["N"]}).collect()) == ["N"]
    got = restrict(df, {"region": ["S", None]}).collect()
    assert sorted((r[0] is None, r[0] or "") for r in got) == [(False, "S"), (True, "")]
    assert restrict(df, {"region": []}).count() == 0
