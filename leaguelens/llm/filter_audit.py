"""How filters on documents interact: what each removes, and what it would remove in any other order.

Every filter stores the relation of the documents that fail it: their keys, parts and labels, no texts.  What a
filter removes after any set of earlier filters is its own relation less theirs, a chain of left-anti joins
on the key; each chain extends a shorter one by one join.  The relation's other rows failed an earlier filter and are
redundant there.  Since what earlier filters leave doesn't depend on their order, one relation for each set
of earlier filters serves all orders, and survivors follow by subtraction.

The relations meet only on keys that are unique in them, so no key is hot.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.llm.common import SPACES, clean_labels, row_key, text_of, written

_RELATION = ["key", "part", "good", "toxic", "copies"]


def text_filters(text: Column) -> dict[str, Column]:
    """The failure conditions of the standard filters, by letter.

    A: under 100 words; B: under 80 % of the words distinct; C: over 10 % of the characters capitals A-Z; D: a special character.
    """
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _later_copies(rows: DataFrame) -> DataFrame:
    """The rows whose text a row with a smaller ``doc_id`` has; a row without id counts as last."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")
    firsts = rows.groupBy("digest").agg(first).select("first.doc_id", "first.key")
    # rows that share the first one's id don't come after it
    return rows.join(firsts.select("key").hint("merge"), "key", "left_anti")


def failing_relations(docs: DataFrame, labels: DataFrame, part: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """All documents without their texts, and for each filter the relation of those that fail it."""
    texts = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text_of().alias("text"), row_key().alias("key"))
    conditions = text_filters(F.col("text"))
    facts = texts.select("key", "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), *[c.alias(f) for f, c in conditions.items()])
    names = facts.columns
    facts = facts.groupBy(*names).agg(F.count(F.lit(1)).alias("copies"))
    # a document without id has no label; its key keeps such rows apart
    facts = facts.withColumn("id", F.coalesce(F.col("doc_id").cast("string"), F.hex("key")))
    for label, name in (("quality", "good"), ("toxic", "toxic")):
        marked = clean_labels(labels, label).where("label = 1").select(F.col("doc_id").cast("string").alias("id"), F.lit(1).alias(name))
        facts = facts.join(marked.hint("merge"), "id", "left").na.fill(0, [name])
    rows = written(facts.drop("id"), "filter-facts")
    failing = {f: rows.where(F.col(f)) for f in conditions} | {"E": _later_copies(rows)}
    return rows, {f: written(df.select(_RELATION), f"failing-{f}") for f, df in failing.items()}


def removals(name: str, failing: dict[str, DataFrame]) -> DataFrame:
    """For one filter, by set of earlier filters and part: the documents removed, and the good and toxic ones among them.

    Columns: ``filter``, ``earlier`` (letters in order), ``part``, ``removed``, ``good_lost`` and ``toxic_lost``.
    """
    others = sorted(set(failing) - {name})
    left = {(): failing[name]}
    for earlier in (s for size in range(1, len(others) + 1) for s in combinations(others, size)):
        left[earlier] = left[earlier[:-1]].join(failing[earlier[-1]].select("key").hint("merge"), "key", "left_anti")
    rows = reduce(DataFrame.union, [df.select(F.lit("".join(s)).alias("earlier"), *_RELATION[1:]) for s, df in left.items()])
    count = lambda weight: F.sum(F.col("copies") * weight)
    sums = [count(F.lit(1)).alias("removed"), count(F.col("good")).alias("good_lost"), count(F.col("toxic")).alias("toxic_lost")]
    return rows.groupBy(F.lit(name).alias("filter"), "earlier", "part").agg(*sums)


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What every filter does at every place of every order, for each value of the column ``part``.

    Filters are those of ``text_filters`` and E: the text is that of a smaller ``doc_id``.  NULL texts count as empty, a NULL
    part as ''.  Repeated rows (same id and text) each count, and none is the other's copy.  An empty table gives an empty result.

    Columns: ``part``, ``filter_order`` (applied left to right), ``step`` (from 1), and for the filter of that step:
    ``kept`` (documents left after it), ``removed``, ``redundant`` (it fails them, but an earlier filter removed them), ``unique_fails`` (they
    fail no other filter), ``good_lost`` and ``toxic_lost`` (labelled documents among the removed) and ``shapley`` (its removals summed over all orders).
    """
    rows, failing = failing_relations(docs, labels, part)
    # one job a filter: a single plan of all joins takes too much of the driver's memory where there are many partitions
    counts = reduce(DataFrame.union, [written(removals(f, failing), f"removals-{f}") for f in failing])
    letters = sorted(failing)
    steps = [
        F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(i + 1).alias("step"), F.lit(f).alias("filter"), F.lit("".join(sorted(order[:i]))).alias("earlier"))
        for order in permutations(letters)
        for i, f in enumerate(order)
    ]
    grid = rows.groupBy("part").agg(F.sum("copies").alias("total")).select("part", "total", F.inline(F.array(*steps)))
    size = F.length("earlier")
    totals = counts.groupBy("filter", "part").agg(
        F.max(F.when(size == 0, F.col("removed"))).alias("fails"), F.max(F.when(size == len(letters) - 1, F.col("removed"))).alias("unique_fails")
    )
    full = grid.join(counts, ["filter", "earlier", "part"], "left").join(totals, ["filter", "part"], "left").na.fill(0)
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return full.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails",
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
