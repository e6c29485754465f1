"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells of source, language and topic. The tokens wanted from
each cell are raked: scaled so that they match the target of every source, then
of every language, then of every topic, again and again until all agree. A cell
never gives more than it has. Its documents are then sampled with the
probability that yields the wanted tokens. Everything is DataFrame code; only
the table of cells goes through the passes.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored

#: Topics by the first pattern that a text matches; all other texts are "general". A pattern is tried
#: only on texts that hold one of the marks before it, in small letters, without which it can't match.
TOPICS = {
    "legal": (("licen", "copyright", "warranty", "lizenz"), r"(?i)\b(licen[cs]ed?|copyright|warranty|lizenz|licence|licencia)\b"),
    "contact": (("@", "://"), r"[\w.+-]+@[\w-]+\.\w|\bhttps?://"),
    "tabular": (("|",), r"\|[^|\n]*\|[^|\n]*\|"),
}
#: Share of all tokens to keep.
KEEP = 0.9
#: Targets are the present shares raised to this power: below 1, small groups gain.
FLATTEN = 0.7
PASSES, PASSES_A_JOB, TOLERANCE = 12, 3, 0.01
DIMENSIONS = ("source", "lang", "topic")


def described(docs: DataFrame, topics: dict[str, tuple[tuple[str, ...], str]] = TOPICS) -> DataFrame:
    """``source, lang``, the topic, the tokens (words, and one for the document's end) and the whole row as ``document``."""
    rows = docs.select("source", "lang", F.lower("text").alias("small"), F.struct("*").alias("document"))
    topic = F.lit("general")
    for name, (marks, pattern) in reversed(topics.items()):
        marked = reduce(or_, (F.contains("small", F.lit(mark)) for mark in marks))
        topic = F.when(marked & F.col("document.text").rlike(pattern), name).otherwise(topic)
    text = F.btrim("document.text", F.lit(" \t\n\r\v\f"))
    words = F.when(F.length(text) > 0, F.size(F.split(text, r"\s+"))).otherwise(0)
    return rows.select("source", "lang", topic.alias("topic"), (words + 1).cast("long").alias("tokens"), "document")


def rake(cells: DataFrame, targets: dict[str, DataFrame], passes: int = PASSES, tolerance: float = TOLERANCE) -> DataFrame:
    """Fit ``wanted`` of the cells (their dimensions and ``tokens``) to the targets.

    ``targets`` holds for each dimension a table of its values and the tokens
    wanted of each, ``goal``. A value without a goal keeps what it has. The
    result is stored every few passes; the fit ends when the last of them moved
    no cell by more than ``tolerance`` of its tokens.
    """
    fitted = cells.withColumn("wanted", F.col("tokens").cast("double"))
    for name, target in targets.items():
        goals = target.select(F.col(name).alias("value"), F.col("goal").alias(f"goal_{name}"))
        fitted = fitted.join(goals, fitted[name].eqNullSafe(goals["value"]), "left").drop("value")
    for _ in range(0, passes, PASSES_A_JOB):
        for _ in range(PASSES_A_JOB):
            fitted = fitted.withColumn("before", F.col("wanted"))
            for name in targets:
                present = F.sum("wanted").over(Window.partitionBy(name))
                factor = F.coalesce(F.col(f"goal_{name}") / present, F.lit(1.0))
                fitted = fitted.withColumn("wanted", F.least(F.col("tokens"), F.col("wanted") * factor))
        fitted = stored(fitted, "raked")
        moved = fitted.agg(F.max(F.abs(F.col("wanted") - F.col("before")) / F.col("tokens"))).first()[0]
        if moved is None or moved <= tolerance:
            break
    return fitted


def flattened(cells: DataFrame, name: str, keep: float, flatten: float) -> DataFrame:
    """Goals of one dimension, ``keep`` of all tokens in sum: its present shares raised to a power.

    A group that has less than its share gives all it has, and the others make up for it.
    """
    sums = cells.groupBy(name).agg(F.sum("tokens").alias("sum")).withColumn("power", F.pow("sum", F.lit(flatten)))
    wanted, level, known = keep * (sums.agg(F.sum("sum")).first()[0] or 0), 0.0, -1
    while True:  # a higher level uses up more groups, which raises the level for the rest
        spent = F.col("sum") <= level * F.col("power")
        groups, given, powers = sums.agg(F.count_if(spent), F.sum(F.when(spent, F.col("sum"))), F.sum(F.when(~spent, F.col("power")))).first()
        if groups <= known or not powers:
            break
        level, known = (wanted - (given or 0)) / powers, groups
    return sums.select(name, F.least(F.col("sum").cast("double"), level * F.col("power")).alias("goal"))


def gaps(fitted: DataFrame, names: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """``dimension, value, goal, wanted`` and ``gap``, the share of the goal by which a fit of :func:`rake` misses it.

    Goals can contradict each other, or ask for more than the cells hold. Values without a goal are left out.
    """
    found = [fitted.groupBy(F.lit(name).alias("dimension"), F.col(name).alias("value")).agg(
        F.first(f"goal_{name}").alias("goal"), F.sum("wanted").alias("wanted")) for name in names if f"goal_{name}" in fitted.columns]
    return reduce(DataFrame.unionByName, found).where("goal is not null").withColumn("gap", F.try_divide(F.abs(F.col("wanted") - F.col("goal")), "goal"))


def weighed(docs: DataFrame, targets: dict[str, DataFrame] | None, keep: float, flatten: float, topics: dict[str, tuple[tuple[str, ...], str]], seed: int) -> DataFrame:
    """The described rows with their ``probability`` and the draw, ``sampled``."""
    rows = described(docs, topics)
    cells = stored(rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "cells")
    targets = targets or {name: flattened(cells, name, keep, flatten) for name in DIMENSIONS}
    fitted = rake(cells, targets).select(
        *(F.col(name).alias(f"cell_{name}") for name in DIMENSIONS), (F.col("wanted") / F.col("tokens")).alias("probability"))
    same = [F.col(name).eqNullSafe(F.col(f"cell_{name}")) for name in DIMENSIONS]
    draw = F.pmod(F.xxhash64("document.doc_id", "document.text", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return rows.join(fitted, same).withColumn("sampled", draw < F.col("probability"))


def mix(docs: DataFrame, targets: dict[str, DataFrame] | None = None, keep: float = KEEP, flatten: float = FLATTEN,
        topics: dict[str, tuple[tuple[str, ...], str]] = TOPICS, seed: int = 0) -> DataFrame:
    """Sampling probabilities that bring sources, languages and topics to their targets.

    ``targets`` as for :func:`rake`; without them the present shares are
    flattened. Returns one row per input row: ``doc_id, source, lang, topic,
    tokens``, the ``probability`` of keeping it, and ``sampled``, whether it is
    kept. The draw is a hash of id, text and seed, so it repeats exactly and
    repeated rows share it. Null sources and languages are groups of their own;
    null and empty texts count one token. Other columns are ignored.
    """
    return weighed(docs, targets, keep, flatten, topics, seed).select(
        "document.doc_id", "source", "lang", "topic", "tokens", "probability", "sampled")


def sample(docs: DataFrame, targets: dict[str, DataFrame] | None = None, keep: float = KEEP, flatten: float = FLATTEN,
           topics: dict[str, tuple[tuple[str, ...], str]] = TOPICS, seed: int = 0) -> DataFrame:
    """The rows that :func:`mix` keeps, with all their columns."""
    return weighed(docs, targets, keep, flatten, topics, seed).where("sampled").select("document.*")
