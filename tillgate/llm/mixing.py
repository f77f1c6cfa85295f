"""Mixes sources to target weights by entropy balancing.

Every document gets the rate that stays closest to one copy, in entropy, while
its source's words add up to the target and no rate exceeds the allowed repeats.
The solution tilts rates exponentially by document size with one multiplier a
source, which Newton's method finds on counts of documents by source and size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgate.llm.tables import stored

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3

_UNIT = 1 << 24
_STEPS = 60
_LONG = 1000


def word_count(text: Column) -> Column:
    """Words of ``text``, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_no, source_size, target) for rows with ``source`` and ``size``.

    Sources in code point order, null last, take the weights in turn and share the
    sum of all sizes by them.  No target exceeds ``max_copies`` times its source's
    size; what is above goes to the others by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("fill", "source_no")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.sign("size")).alias("_filled"))
    rows = (
        totals.withColumn("source_no", F.row_number().over(ordered))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1))
        .withColumn("cap", F.col("source_size") * max_copies)
        .withColumn("fill", F.col("cap") / F.col("weight"))
        # The share per weight if all sources that fill up sooner stay at their caps.
        .withColumn("capped", F.sum("cap").over(by_fill) - F.col("cap"))
        .withColumn("open", F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(Window.partitionBy()) - F.col("capped")) / F.col("open"))
    )
    first_open = F.when(F.col("level") <= F.col("fill"), F.struct("fill", "source_no", "level"))
    level = F.min(first_open).over(Window.partitionBy())["level"]
    return rows.select(
        "source",
        "source_no",
        "source_size",
        F.least(F.col("cap").cast("double"), F.col("weight") * level).alias("target"),
        (F.col("source_size") / F.greatest("_filled", F.lit(1))).alias("mean_size"),
    )


def _rate(max_copies: int) -> Column:
    """Copies per document under the multiplier ``tilt``; 1 where it is 0."""
    return F.lit(float(max_copies)) / (1 + (max_copies - 1) * F.exp(-F.col("tilt") * F.col("size") / F.col("mean_size")))


def balance_rates(counts: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """``targets`` with the multiplier ``tilt`` at which expected words meet ``target``.

    ``counts`` has the number ``n`` of documents by ``source_no`` and ``size``.  Newton
    steps are kept within the bracket known so far, so they converge from any start;
    a column ``tilt`` of ``targets`` gives a near one.
    """
    start = F.col("tilt") if "tilt" in targets.columns else F.lit(0.0).alias("tilt")
    state = targets.select(
        "source_no", "target", "mean_size", start, *[F.lit(v).alias(c) for c, v in (("low", -1e6), ("high", 1e6), ("miss", 1.0))]
    )
    state = stored(state, "mixing-state")
    rate = _rate(max_copies)
    for _ in range(_STEPS):
        words = F.col("n") * F.col("size")
        sums = (
            counts.join(state, "source_no")
            .groupBy("source_no")
            .agg(
                F.sum(words * rate).alias("words"),
                F.sum(words * F.col("size") / F.col("mean_size") * rate * (1 - rate / max_copies)).alias("slope"),
            )
        )
        over = F.col("words") - F.col("target")
        reach = F.abs("tilt") + 2
        step = F.greatest(-reach, F.least(reach, F.coalesce(F.try_divide(over, F.col("slope")), F.signum(over) * reach)))
        following = (
            state.join(sums, "source_no")
            .withColumn("low", F.when(over < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(over > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("next", F.col("tilt") - step)
            .withColumn("next", F.when(F.col("next").between(F.col("low"), F.col("high")), F.col("next")).otherwise((F.col("low") + F.col("high")) / 2))
            .select("source_no", "target", "mean_size", F.col("next").alias("tilt"), "low", "high", (F.abs(over) / F.col("target")).alias("miss"))
        )
        state = stored(following, "mixing-state")
        if (state.agg(F.max("miss")).first()[0] or 0) < 1e-6:
            break
    return state.select("source_no", "target", "mean_size", "tilt")


def round_longest(counts: DataFrame, rates: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """(source_no, gap, left, fixed): copies of the longest documents, and the words then missing.

    ``fixed`` has the ``total`` copies of all ``m`` documents of a ``size``, for sizes above
    a thousandth of their source, of which there are fewer than a thousand documents.
    ``left`` counts the words of the others.
    They are rounded from the longest down.  Each takes a rate at which it and all
    shorter ones would meet the words still missing, and leaves no more missing than
    the shorter ones can fill, nor takes too many, where that is possible.
    """
    words = F.col("n") * F.col("size")
    sizes = counts.groupBy("source_no").agg(F.sum(words).alias("source_size"))
    rated = counts.join(rates, "source_no").withColumn("rate", _rate(max_copies))
    longest = F.when(F.col("size") * _LONG > F.col("source_size"), F.struct("size", "n", "rate"))
    sources = rated.join(sizes, "source_no").groupBy("source_no").agg(
        F.first("target").alias("gap"),
        F.sum(words).cast("double").alias("left"),
        F.sum(words * F.col("rate")).alias("expected"),
        F.sort_array(F.collect_list(longest), asc=False).alias("longest"),
    )

    def fix(state: Column, group: Column) -> Column:
        size, n, gap = group["size"], group["n"], state["gap"]
        left = state["left"] - size * n
        room = max_copies * state["left"] - state["expected"]
        more = group["rate"] + (max_copies - group["rate"]) * F.coalesce(F.try_divide(gap - state["expected"], room), F.lit(0.0))
        less = group["rate"] * F.coalesce(F.try_divide(gap, state["expected"]), F.lit(0.0))
        wanted = n * F.when(gap > state["expected"], more).otherwise(less) + state["carry"]
        most, least = F.floor(gap / size), F.ceil((gap - max_copies * left) / size)
        # Where no number fits, one copy too few may be closer than one too many.
        few = (least > most) & (gap - most * size - max_copies * left < least * size - gap)
        total = F.when(few, most).otherwise(F.greatest(least, F.least(most, F.round(wanted).cast("long"))))
        total = F.greatest(F.lit(0), F.least(n * max_copies, total)).cast("long")
        settled = F.transform(F.array(F.struct(wanted.alias("wanted"), total.alias("total"))), lambda got: F.struct(
            (gap - got["total"] * size).alias("gap"),
            left.alias("left"),
            (state["expected"] - group["rate"] * size * n).alias("expected"),
            F.greatest(F.lit(-0.5), F.least(F.lit(0.5), got["wanted"] - got["total"])).alias("carry"),
            F.concat(state["fixed"], F.array(F.struct(size.alias("size"), n.alias("m"), got["total"].alias("total")))).alias("fixed"),
        ))
        return settled[0]

    none = F.array().cast("array<struct<size:bigint,m:bigint,total:bigint>>").alias("fixed")
    start = F.struct("gap", "left", "expected", F.lit(0.0).alias("carry"), none)
    return sources.withColumn("end", F.aggregate("longest", start, fix)).select("source_no", "end.gap", "end.left", "end.fixed")


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES
) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row of ``docs``.

    Copies are whole numbers from 0 to ``max_copies``.  The longest documents get theirs
    first, and the rates of the others are solved again for the words still missing.  So
    each source's words, copies counted, differ from its target by a thousandth of the
    source at most.  A source of so few documents that each holds more than that may miss
    by about its shortest one, or more where the others cannot make up for a long one.  Documents
    of equal source and size share their rate, and a hash of doc_id decides which of
    them get the odd copies, so reruns agree.  Texts without words get no copy.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing-sizes")
    targets = stored(source_targets(sizes, weights, max_copies), "mixing-targets")
    numbered = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    counts = stored(numbered.where("size > 0").groupBy("source_no", "size").agg(F.count("*").alias("n")), "mixing-counts")
    rates = balance_rates(counts, targets.where("target > 0"), max_copies)
    rounded = stored(round_longest(counts, rates, max_copies), "mixing-longest")
    fixed = rounded.select("source_no", F.inline("fixed"))
    rest = rates.drop("target").join(rounded.select("source_no", F.col("gap").alias("target"), "left"), "source_no")
    shorter = stored(counts.join(fixed, ["source_no", "size"], "left_anti"), "mixing-shorter")
    solvable = (F.col("target") > 0) & (F.col("target") < max_copies * F.col("left"))
    # The others take no copy or all that are allowed.
    settled = rest.where(~solvable).select("source_no", "target", "mean_size", (F.signum("target") * 2e6 - 1e6).alias("tilt"))
    rates = balance_rates(shorter, rest.where(solvable), max_copies).unionByName(settled)

    held = F.col("total") * F.lit(_UNIT) / F.col("m")
    rate = F.coalesce(held, F.least(_rate(max_copies), F.lit(max_copies)) * _UNIT, F.lit(0))
    rated = (
        numbered.join(fixed, ["source_no", "size"], "left")
        .join(rates.select("source_no", "tilt"), "source_no", "left")
        .withColumn("rate", F.when(F.col("size") > 0, F.floor(rate)).otherwise(0).cast("long"))
        .select("doc_id", "source", "source_no", "size", "source_size", "target", "rate")
    )
    return round_in_order(rated).select("doc_id", "source", "size", "source_size", "target", F.col("copies").cast("int"))


def round_in_order(rated: DataFrame) -> DataFrame:
    """``rated`` with whole ``copies`` for its ``rate``, which counts in units of 2**-24 copies.

    Documents of a source queue up by size, the longest first, and equal ones by a hash of
    doc_id.  Each gets what the rounded sum of rates grows by with it, so the words taken
    stay within half the longest document of those wanted.  Sums are formed in slices of
    the queue and carried over from slice to slice, so no task sees a whole source.
    """
    draw = F.xxhash64("doc_id", F.lit(1)).alias("draw")
    queue = rated.select("*", draw).repartitionByRange("source_no", F.desc("size"), "draw")
    queue = stored(queue.withColumn("slice", F.spark_partition_id()), "mixing-queue")
    slices = queue.groupBy("source_no", "slice").agg(F.sum("rate").alias("rates"))
    earlier = F.sum("rates").over(Window.partitionBy("source_no").orderBy("slice")) - F.col("rates")
    slices = stored(slices.select("source_no", "slice", earlier.alias("earlier")), "mixing-slices")
    within = Window.partitionBy("slice", "source_no").orderBy(F.desc("size"), "draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    whole = lambda units: F.shiftright(units + _UNIT // 2, 24)
    return (
        queue.withColumn("upto", F.sum("rate").over(within))
        .join(slices, ["source_no", "slice"])
        .withColumn("upto", F.col("upto") + F.col("earlier"))
        .withColumn("copies", whole(F.col("upto")) - whole(F.col("upto") - F.col("rate")))
    )


def apply_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it.

    Rows that repeat doc_id, source and size all get the larger number of copies.
    """
    copies = mix_sources(docs, weights, max_copies).where("copies > 0")
    copies = copies.groupBy("doc_id", "source", "size").agg(F.max("copies").alias("copies"))
    sized = docs.withColumn("_size", word_count(F.col("text")))
    same = sized["doc_id"].eqNullSafe(copies["doc_id"]) & sized["source"].eqNullSafe(copies["source"]) & (sized["_size"] == copies["size"])
    repeated = sized.join(copies, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies["copies"])))
    return repeated.select(*[sized[c] for c in docs.columns])
