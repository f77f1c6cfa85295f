"""Rules between columns against plain Python.  The small rows are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tillgate.operators import rules
from tillgate.operators.rules import Rule, column_rules, find_rules, rule_breaks
from tillgate.sources.tables import read_pos_transactions


def brute_force(rows, columns, size, max_breaks, min_compared=0.01):
    found, usual = {}, {}
    for width in range(1, size + 1):
        level = {}
        for have in combinations(columns, width):
            for c in columns:
                if c in have or any(r.dependent == c and set(r.determinants) <= set(have) for r in found):
                    continue
                groups = defaultdict(Counter)
                for r in rows:
                    if None not in (key := tuple(r[h] for h in have)) and r[c] is not None:
                        groups[key][r[c]] += 1
                shared = [g for g in groups.values() if g.total() > 1]
                n = sum(g.total() for g in shared)
                breaks = n - sum(max(g.values()) for g in shared)
                if n and n >= min_compared * len(rows) and breaks <= max_breaks * n:
                    level[Rule(have, c)] = (n, breaks)
        found |= level
    return found


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_rules_equal_those_of_all_groups(spark, data_root, scale):
    sales = read_pos_transactions(spark, os.path.join(data_root, scale))
    rows = [r.asDict() for r in sales.collect()]
    got = find_rules(sales, sales.columns)
    assert got == brute_force(rows, sales.columns, 1, 0.05)
    assert Rule(("source_batch",), "ingestion_time") in got or Rule(("transaction_id",), "product_id") in got
    breaks = rule_breaks(sales, list(got)).groupBy("determinants", "dependent").sum("n_rows").collect()
    assert {Rule(tuple(r[0]), r[1]): r[2] for r in breaks} == {rule: n for rule, (_, n) in got.items() if n}


def test_pairs_of_columns_and_values_that_break_them(spark):
    rows = [(a, b, (a * 7 + b * 3) % 10, None if a else b) for a in range(6) for b in range(6) for _ in range(5)]
    rows += [(1, 1, 9, None), (None, 1, 4, 4)]
    table = spark.createDataFrame(rows, "a int, b int, c int, d int")
    got = find_rules(table, table.columns, size=2)
    names = ["a", "b", "c", "d"]
    assert got == brute_force([dict(zip(names, r)) for r in rows], names, 2, 0.05)
    rule = Rule(("a", "b"), "c")
    assert got[rule] == (181, 1)
    assert [tuple(r) for r in rule_breaks(table, [rule]).collect()] == [(["a", "b"], "c", ["1", "1"], "9", "0", 1)]


def test_no_rows_have_no_rules(spark):
    table = spark.createDataFrame([], "a int, b int")
    assert column_rules(table, ["a", "b"]).isEmpty() and rule_breaks(table, []).isEmpty()


def test_rows_with_an_id_of_their_own_are_left_out_early(spark):
    table = spark.createDataFrame([(i if i else 1, i % 2, i % 3) for i in range(100)] + [(None, 1, 1)] * 2, "id int, a int, b int")
    assert sorted(map(tuple, rules._sharing(table, ("id",)).collect())) == [(1, 0, 0), (1, 1, 1)]
    counts = rules._value_counts(table, [Rule(("id",), "a"), Rule(("id",), "b"), Rule(("a",), "b")])
    assert {r.rule: r.n for r in counts.groupBy("rule").sum("n").toDF("rule", "n").collect()} == {0: 2, 1: 2, 2: 102}


def test_few_values_do_not_pass_for_a_rule(spark):
    table = spark.range(20_000).selectExpr("id % 10 a", "id div 10 % 10 b", "id % 10 div 2 c")
    wrong, right = Rule(("a",), "b"), Rule(("a",), "c")
    assert rules._plausible(table, [wrong, right], 0.05) == [wrong, right]
    assert rules._not_refuted(table, [wrong, right], 0.05) == [right]
