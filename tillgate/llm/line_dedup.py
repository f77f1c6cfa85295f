"""Removes passages of two or more lines that occurred earlier in the corpus.

A hash of two neighbouring lines rolls over every text and sets boundaries where it is
a multiple of ``SPACING``.  Since they depend on nothing else, a passage is cut into the
same chunks wherever it stands.  Chunks that an earlier text holds go as a whole.  In
the others, each pair of neighbouring lines is looked up, so that short passages and
the ends of long ones are found too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate.llm.tables import stored


#: Lines between two boundaries, on average.
SPACING = 4


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once a row."""
    return F.transform(F.array(value), use)[0]


def line_chunks(text: Column) -> Column:
    """(line, lines) for each chunk of ``text``: its first line, counted from 0, and its lines.

    A chunk has two lines at least, and shares its last one with the next.  Two blank
    lines in a row are a chunk of their own.
    """

    def chunks(lines: Column) -> Column:
        blank = lambda i: ~F.get(lines, i).rlike(r"\S")
        rolled = lambda i: F.pmod(F.xxhash64(F.get(lines, i - 1), F.get(lines, i)), F.lit(SPACING)) == 0
        inside = lambda i: (i > 0) & (i < F.size(lines) - 1)
        edge = lambda i: inside(i) & (rolled(i) | (blank(i) & (blank(i - 1) | blank(i + 1))))
        cuts = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: (i == 0) | edge(i))
        chunk = lambda start, end: F.struct(start.alias("line"), F.slice(lines, start + 1, end - start + 1).alias("lines"))
        ends = lambda starts: F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.size(lines) - 1))
        return _let(cuts, lambda starts: F.zip_with(starts, ends(starts), chunk))

    return _let(F.split(text, "\n"), chunks)


def _digest(text: Column) -> Column:
    """SHA-256, which stands for the text: no two texts are known to share one."""
    return F.unhex(F.sha2(text, 256))


def _repeated(keys: DataFrame, name: str) -> DataFrame:
    """(key, first_doc, first_line) of every ``key`` that occurs more than once.

    Stored, because Spark splits a frequent key only between inputs that it need not aggregate first.
    """
    first = keys.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "line")).alias("first")).where("n > 1")
    return stored(first.select("key", F.col("first.doc_id").alias("first_doc"), F.col("first.line").alias("first_line")), name)


def _without(text: Column, gone: Column) -> Column:
    """(text, n_removed_lines) without the lines numbered in ``gone``; white space alone goes too."""

    def cut(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        kept = F.transform(left, lambda i: F.get(lines, i))
        return _let(
            F.struct(F.array_join(kept, "\n").alias("text"), F.size(left).alias("n")),
            lambda rest: F.when(
                rest["text"].rlike(r"\S"),
                F.struct(rest["text"].alias("text"), (F.size(lines) - rest["n"]).alias("n_removed_lines")),
            ).otherwise(F.struct(F.lit("").alias("text"), F.size(lines).alias("n_removed_lines"))),
        )

    return _let(F.split(text, "\n"), cut)


def drop_repeated_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated runs cut out of ``text``, and how many lines went.

    A run is two or more lines, one with a visible character, that also stand earlier
    by doc_id and place.  All its lines go, so each line's first copy stays.  Adds
    ``n_lines`` and ``n_removed_lines``.  Null texts and rows with a null doc_id pass
    unchanged, with 0 removed lines; rows that repeat a doc_id are treated alike.  A
    text of which nothing visible is left becomes empty; its row stays.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed_lines")]
    docs = docs.select(*columns)
    texts = docs.where("doc_id is not null and instr(text, '\n') > 0")
    chunks = texts.select("doc_id", F.inline(line_chunks(F.col("text")))).withColumn("_text", F.array_join("lines", "\n"))
    pair = lambda line, i: _digest(F.concat(line, F.lit("\n"), F.get("lines", i + 1)))
    pairs = F.transform(F.slice("lines", 1, F.size("lines") - 1), pair)
    chunks = chunks.where(r"_text rlike '\\S'").select("doc_id", "line", _digest(F.col("_text")).alias("key"), pairs.alias("pairs"))
    chunks = stored(chunks, "line-chunks")
    copied = F.col("first_doc").isNotNull() & ((F.col("doc_id") != F.col("first_doc")) | (F.col("line") != F.col("first_line")))
    met = chunks.join(_repeated(chunks.select("doc_id", "line", "key"), "chunk-firsts"), "key", "left").withColumn("copied", copied)
    # A pair of lines stands first in a chunk that is no copy, so only those are looked into.
    open_ones = met.where("not copied").select("doc_id", F.col("line").alias("start"), F.posexplode("pairs").alias("at", "key"))
    keys = stored(open_ones.select("doc_id", (F.col("start") + F.col("at")).alias("line"), "key"), "line-pairs")
    again = keys.join(_repeated(keys, "line-firsts"), "key").where("doc_id != first_doc or line != first_line")
    again = again.withColumn("last", F.col("line") + 1)
    whole = met.where("copied").withColumn("last", F.col("line") + F.size("pairs"))
    found = again.unionByName(whole.select(*again.columns))
    # In a line's third copy in a row, the second one still belongs to the first pair.
    overlaps = (F.col("doc_id") == F.col("first_doc")) & (F.col("line") == F.col("first_line") + 1)
    lines = F.when(overlaps, F.array("last")).otherwise(F.sequence("line", "last"))
    gone = found.groupBy("doc_id").agg(F.flatten(F.collect_list(lines)).alias("gone"))

    marked = docs.join(gone, "doc_id", "left").withColumn("rest", F.when(F.col("gone").isNotNull(), _without(F.col("text"), F.col("gone"))))
    return marked.select(
        *[F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.col("rest.text")).alias("text") if c == "text" else F.col(c) for c in columns],
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
        F.coalesce("rest.n_removed_lines", F.lit(0)).alias("n_removed_lines"),
    )
