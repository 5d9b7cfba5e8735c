"""Mixing sources to target weights by iterative proportional fitting.

Documents are counted in cells of source, language and topic. The cells'
token weights are scaled to each set of target shares in turn until all of
them hold, and every document is then drawn with its cell's probability. A cell
that is too small for its weight is taken whole, and the others make up for it.
All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from loadbay.llm.tables import stored

DIMENSIONS = ("source", "lang", "topic")


def tokens(text: Column | str = "text") -> Column:
    """Words between white space; 0 for a NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def text_form(text: Column | str = "text") -> Column:
    """A coarse topic that any text has: ``table``, ``note`` (under 100 words),
    ``article`` or ``long read`` (2,000 words and more)."""
    text = F.col(text) if isinstance(text, str) else text
    return (F.when(text.contains(" | "), "table").when(tokens(text) < 100, "note")
            .when(tokens(text) < 2000, "article").otherwise("long read"))


def tempered(cells: DataFrame, dimension: str, exponent: float = 0.7) -> DataFrame:
    """Target shares of a dimension's values: their token shares raised to
    ``exponent``, which lifts small values and lowers dominant ones."""
    total = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("share"))
    return total.where("share > 0")


def _reachable(cells: DataFrame, name: str, size: float) -> DataFrame:
    """Targets in tokens that add up to ``size``: values with fewer tokens than
    their share asks for give all they have, the others share the rest."""
    values = stored(cells.groupBy(name).agg(F.sum("tokens").alias("held"), F.first(f"{name}_target").alias("share")), "targets")
    unit = 0.0
    while True:
        scarce = F.col("held") <= F.col("share") * unit
        given, shares = values.agg(F.sum(F.when(scarce, F.col("held")).otherwise(0)),
                                   F.sum(F.when(scarce, 0.0).otherwise(F.col("share")))).first()
        grown = (size - given) / shares if shares else unit
        if grown <= unit * (1 + 1e-12):
            break
        unit = grown
    return values.select(F.col(name).alias("value"), F.least("held", F.col("share") * unit).alias("reachable"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float = 0.5, tolerance: float = 1e-4,
         sweeps: int = 50, sweeps_a_write: int = 5) -> DataFrame:
    """Add ``weight``, the number of tokens that the mix should have of each cell.

    ``cells`` has one row per combination of the dimensions with ``tokens``;
    ``targets`` has a ``share`` per value of a dimension, in any unit. The
    weights add up to the share ``keep`` of the tokens. Values
    without a target get none of the mix, and targets for values that have no
    tokens are left out. No weight exceeds its cell's tokens: such a cell is
    whole, and the rest is scaled to what is left of the targets. Stops when
    every marginal is within ``tolerance`` of the mix, or after ``sweeps``
    (targets that contradict each other never fit exactly).
    """
    def with_targets(cells: DataFrame, name: str, wanted: DataFrame) -> DataFrame:
        return (cells.drop(f"{name}_target").join(wanted, F.col(name).eqNullSafe(F.col("value")), "left").drop("value")
                .fillna(0.0, [f"{name}_target"]))

    for name, target in targets.items():
        cells = with_targets(cells, name, target.select(
            F.col(name).alias("value"), F.col("share").cast("double").alias(f"{name}_target")))
    cells = stored(cells.where(F.least(*[F.col(f"{name}_target") for name in targets], F.col("tokens").cast("double")) > 0), "cells")
    size = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    for name in targets:
        cells = with_targets(cells, name, _reachable(cells, name, size).withColumnRenamed("reachable", f"{name}_target"))
    # ``scaled`` may exceed a cell's tokens, its weight does not
    cells = cells.withColumn("scaled", F.col("tokens") * F.lit(keep))
    weight, whole = F.least("scaled", "tokens"), F.col("scaled") >= F.col("tokens")
    for _ in range(0, sweeps, sweeps_a_write):
        for _ in range(sweeps_a_write):
            for name in targets:
                value, target = Window.partitionBy(name), F.col(f"{name}_target")
                held = F.sum(weight).over(value)
                fixed = F.sum(F.when(whole, F.col("tokens")).otherwise(0)).over(value)
                free = held - fixed
                cells = cells.withColumn("scaled", F.col("scaled") * F.when(
                    (free > 0) & (target > fixed), (target - fixed) / free).otherwise(target / held))
        cells = stored(cells, "cells")
        errors = [F.abs(F.sum(weight).over(Window.partitionBy(name)) - F.col(f"{name}_target")) for name in targets]
        if (cells.select(F.greatest(*errors).alias("e")).agg(F.max("e")).first()[0] or 0.0) <= tolerance * size:
            break
    return cells.withColumn("weight", weight).drop("scaled", *[f"{name}_target" for name in targets])


def sample_to_targets(docs: DataFrame, targets: dict[str, DataFrame] | None = None,
                      keep: float = 0.5, seed: int = 17) -> DataFrame:
    """Draw documents so that tokens meet the target shares of every dimension.

    ``docs`` has ``doc_id``, ``tokens`` and the dimensions' columns; all of its
    columns come back, with the ``probability`` each drawn document had.
    Targets default to :func:`tempered` shares. The sample holds the share
    ``keep`` of all tokens that have targets. No document is drawn twice: cells
    too small for their target are taken whole. A document is drawn by the hash of its id, so the
    sample is the same in every run. NULL is a value like any other; documents
    without tokens have no weight and are not drawn.
    """
    cells = stored(docs.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "cells")
    targets = targets or {name: tempered(cells, name) for name in DIMENSIONS}
    mix = rake(cells, targets, keep)
    chance = mix.select(*[F.col(name).alias(f"cell_{name}") for name in DIMENSIONS],
                        (F.col("weight") / F.col("tokens")).alias("probability"))
    same = [F.col(name).eqNullSafe(F.col(f"cell_{name}")) for name in DIMENSIONS]
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return (docs.drop("probability").join(chance, same).drop(*[f"cell_{name}" for name in DIMENSIONS])
            .where((draw < F.col("probability")) & (F.col("tokens") > 0)))
