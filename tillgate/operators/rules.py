"""Columns whose values settle those of others, and the values that break such a rule.

A rule says that rows with equal determining columns have one value in another column.
Grouping by that column as well then splits hardly any group, which sketches of the
numbers of groups show in one pass.  Rules that survive it are tried on a part of the
rows, which can only refute them, and those left are counted exactly on all rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import combinations
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketches have 2**SKETCH_BITS registers; a rule may be off by SKETCH_MARGIN standard errors.
SKETCH_BITS = 12
SKETCH_MARGIN = 4
#: Rules are first tried on this many times the share of rows that may break one.
PROOF = 2


class Rule(NamedTuple):
    determinants: tuple[str, ...]
    dependent: str


def _known(columns) -> F.Column:
    return reduce(and_, [F.col(c).isNotNull() for c in columns])


def _plausible(rows: DataFrame, rules: list[Rule], max_breaks: float) -> list[Rule]:
    """The rules that at most ``max_breaks`` of all rows can break, going by sketches.

    Each group beyond one per determining value has a row that breaks the rule.
    """
    sets = sorted({frozenset(r.determinants) for r in rules} | {frozenset([*r.determinants, r.dependent]) for r in rules}, key=sorted)
    groups = [F.hll_sketch_estimate(F.hll_sketch_agg(F.when(_known(s), F.xxhash64(*sorted(s))), SKETCH_BITS)).alias(f"_{i}") for i, s in enumerate(sets)]
    total, *found = rows.agg(F.count("*"), *groups).first()
    n = dict(zip(sets, found))
    off = SKETCH_MARGIN * 1.04 / 2 ** (SKETCH_BITS / 2)
    split = lambda r: n[frozenset([*r.determinants, r.dependent])] * (1 - off) - n[frozenset(r.determinants)] * (1 + off)
    return [r for r in rules if split(r) <= max_breaks * total]


def _texts(columns) -> F.Column:
    return F.array(*[F.col(c).cast("string") for c in columns])


def _digest(columns) -> F.Column:
    """128 bits that stand for the columns' values."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


def _sharing(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The rows whose values in ``columns`` are known and also stand in another row."""
    rows, key = rows.where(_known(columns)), F.xxhash64(*columns)
    keys = rows.groupBy(key.alias("_key")).count().where("count > 1")
    return rows.join(keys, key == F.col("_key"), "left_semi")


def _value_counts(rows: DataFrame, rules: list[Rule], shown: Callable[..., F.Column] = _texts) -> DataFrame:
    """(rule, key, value, n) for the known values of each rule's columns, as ``shown`` gives them.

    A row that shares its determining values with no other tells nothing.  Where most rows
    are such, as with ids, they are left out before the rest is repeated for every rule.
    """
    sets = sorted({r.determinants for r in rules})
    total, *found = rows.agg(F.count("*"), *[F.approx_count_distinct(F.xxhash64(*s)) for s in sets]).first()
    parts = []
    for s, n in zip(sets, found):
        chosen = [(i, r) for i, r in enumerate(rules) if r.determinants == s]
        entry = lambda i, r: F.struct(F.lit(i).alias("rule"), shown(s).alias("key"), shown([r.dependent]).alias("value"))
        if n > total / 2:
            entries = [F.when(_known([*s, r.dependent]), entry(i, r)) for i, r in chosen]
            parts.append(_sharing(rows, s).select(F.inline(F.array_compact(F.array(*entries)))))
        else:
            # Counted rule by rule, a task holds the values of one at a time.
            parts += [rows.where(_known([*s, r.dependent])).select(entry(i, r).alias("_")).select("_.*") for i, r in chosen]
    counted = [part.groupBy("rule", "key", "value").agg(F.count("*").alias("n")) for part in parts]
    return reduce(DataFrame.unionByName, counted)


def _measured(rows: DataFrame, rules: list[Rule]) -> dict[Rule, tuple[int, int]]:
    """Rows that share their determining values with others, and those of them that break the rule."""
    keys = _value_counts(rows, rules, _digest).groupBy("rule", "key").agg(F.sum("n").alias("rows"), F.max("n").alias("usual"))
    sums = keys.where("rows > 1").groupBy("rule").agg(F.sum("rows").alias("compared"), F.sum(F.col("rows") - F.col("usual")).alias("breaking"))
    return {rules[r.rule]: (r.compared, r.breaking) for r in sums.collect()}


def _not_refuted(rows: DataFrame, rules: list[Rule], max_breaks: float) -> list[Rule]:
    """``rules`` without those that a small part of the rows already proves wrong.

    No part of the rows breaks a rule more often than all of them do.  In a large table,
    columns with few values look like rules to the sketches, and this spares counting
    all rows for each of them.
    """
    part = rows.sample(min(1.0, PROOF * max_breaks), seed=1)
    total, measured = rows.count(), _measured(part, rules)
    return [r for r in rules if measured.get(r, (0, 0))[1] <= max_breaks * total]


def find_rules(rows: DataFrame, columns: list[str], size: int = 1, max_breaks: float = 0.05, min_compared: float = 0.01) -> dict[Rule, tuple[int, int]]:
    """Rules with up to ``size`` determining columns, with the rows compared and those that break them.

    Only rows that share their determining values with another can confirm or break a
    rule.  They must be ``min_compared`` of all rows, and at most ``max_breaks`` of them may
    break it.  Rows with a NULL in one of a rule's columns are left out.  A rule is not
    looked for where some of its determining columns already suffice.
    """
    total = rows.count()
    found: dict[Rule, tuple[int, int]] = {}
    for width in range(1, size + 1):
        known = lambda have, dependent: any(r.dependent == dependent and set(r.determinants) <= set(have) for r in found)
        level = [Rule(have, c) for have in combinations(columns, width) for c in columns if c not in have and not known(have, c)]
        level = _plausible(rows, level, max_breaks) if level else []
        level = _not_refuted(rows, level, max_breaks) if level else []
        measured = _measured(rows, level) if level else {}
        found |= {r: (n, breaks) for r, (n, breaks) in measured.items() if n >= min_compared * total and breaks <= max_breaks * n}
    return found


def column_rules(rows: DataFrame, columns: list[str], size: int = 1, max_breaks: float = 0.05) -> DataFrame:
    """(determinants, dependent, rows_compared, rows_breaking) of the rules that ``find_rules`` finds."""
    found = [(list(r.determinants), r.dependent, *n) for r, n in find_rules(rows, columns, size, max_breaks).items()]
    return rows.sparkSession.createDataFrame(found, "determinants array<string>, dependent string, rows_compared long, rows_breaking long")


def rule_breaks(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """(determinants, dependent, key, value, usual_value, n_rows) of the values that break ``rules``.

    ``key`` holds the determining values, and ``usual_value`` what most rows with them
    have, the least value in a tie.
    """
    names = "rule int, determinants array<string>, dependent string"
    named = rows.sparkSession.createDataFrame([(i, list(r.determinants), r.dependent) for i, r in enumerate(rules)], names)
    if not rules:
        return named.selectExpr("determinants", "dependent", "determinants as key", "dependent as value", "dependent as usual_value", "0L as n_rows")
    counts = _value_counts(rows, rules)
    usual = F.min(F.struct((-F.col("n")).alias("n"), "value"))
    keys = counts.groupBy("rule", "key").agg(F.count("*").alias("values"), usual.alias("usual")).where("values > 1")
    broken = keys.select("rule", "key", F.col("usual.value").alias("usual_value"))
    return (
        counts.join(broken, ["rule", "key"])
        .where("value != usual_value")
        .join(F.broadcast(named), "rule")
        .select("determinants", "dependent", "key", F.col("value")[0].alias("value"), F.col("usual_value")[0].alias("usual_value"), F.col("n").alias("n_rows"))
    )
