"""Mix a corpus to target shares of source, language and topic.

Token counts of all combinations are raked by iterative proportional fitting:
each dimension in turn is scaled to its target shares, until all fit.  The
ratio of fitted to present tokens gives each document's chance to be drawn.
All of it is SQL on DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import cut_lineage
from .names import unused_name

FLATTEN = 0.85
"""Power that present shares are raised to when no targets are given; below 1 it lifts rare groups."""

SHORTFALL = 0.01
"""Share of the mix that groups with too few tokens may miss, so that a tiny group cannot shrink the whole mix."""

TOPICS = {
    "tables": r" \| ",
    "licences": r"(?i)\blicen[cs]ed? ",
    "records": r"[0-9]{3}",
}
"""Topics by a pattern that their texts hold, the first that fits; other texts are prose."""


def topic_of(text: Column, topics: dict[str, str] = TOPICS) -> Column:
    """The first topic whose pattern occurs in the text."""
    found = F.lit("prose")
    for name, pattern in reversed(topics.items()):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def tokens_in(text: Column) -> Column:
    """Number of words between white space; an empty or null text has none."""
    text = F.coalesce(text, F.lit(""))
    # An edge of white space leaves an empty piece beside it.
    pieces = F.size(F.split(text, "[ \\t-\\r]+"))
    edges = sum((F.substring(text, at, 1).rlike("[ \\t-\\r]").cast("int") for at in (1, -1)), F.lit(0))
    return F.when(text == "", 0).otherwise(F.greatest(pieces - edges, F.lit(0))).cast("long")


def flattened(cells: DataFrame, dimension: str, power: float = FLATTEN) -> DataFrame:
    """Target shares of a dimension: its present shares to a power, scaled to sum to 1."""
    sums = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("raised"))
    total = sums.agg(F.sum("raised")).first()[0] or 1.0
    return sums.select(dimension, (F.col("raised") / total).alias("share"))


def rake(cells: DataFrame, dimensions: list[str], targets: dict[str, DataFrame] | None = None,
         tolerance: float = 1e-3, max_sweeps: int = 50) -> DataFrame:
    """``cells`` with ``fitted``: tokens whose sums have the target shares in every dimension.

    ``cells`` has a row for each combination, with its ``tokens``.  A target
    frame has the dimension and ``share``; a missing one takes
    :func:`flattened` shares.  Values without a target share, or without
    tokens, get nothing.  Sweeps end when every sum is within ``tolerance`` of
    its target, or after ``max_sweeps``, as targets may contradict each other.
    """
    cells = cut_lineage(cells.where("tokens > 0"))
    for d in dimensions:
        target = (targets or {}).get(d)
        target = flattened(cells, d) if target is None else target.select(d, "share")
        cells = cells.join(target.withColumnRenamed(d, f"_{d}").withColumnRenamed("share", f"_share_{d}"),
                           F.col(d).eqNullSafe(F.col(f"_{d}")), "left").drop(f"_{d}").fillna(0.0, [f"_share_{d}"])
    total = cells.agg(F.sum("tokens")).first()[0]
    fitted = cut_lineage(cells.withColumn("fitted", F.col("tokens").cast("double")))
    for _ in range(max_sweeps if total else 0):
        off = F.lit(0.0)
        for d in dimensions:
            have, want = F.sum("fitted").over(Window.partitionBy(d)), F.col(f"_share_{d}") * float(total)
            fitted = fitted.withColumn(f"_off_{d}", F.abs(have - want) / total) \
                .withColumn("fitted", F.when(have > 0, F.col("fitted") * want / have).otherwise(0.0))
            off = F.greatest(off, F.col(f"_off_{d}"))
        fitted = cut_lineage(fitted.withColumn("_off", off).drop(*(f"_off_{d}" for d in dimensions)))
        worst = fitted.agg(F.max("_off")).first()[0]
        fitted = fitted.drop("_off")
        if worst is None or worst <= tolerance:
            break
    return fitted.drop(*(f"_share_{d}" for d in dimensions))


def least_ratio(fitted: DataFrame, shortfall: float = SHORTFALL) -> float:
    """The least ratio of fitted to present tokens at which a cell is drawn whole.

    Cells above it have fewer tokens than the mix wants of them.  It is as low
    as it can be while they miss at most ``shortfall`` of the mix in all.
    """
    total = fitted.agg(F.sum("fitted")).first()[0]
    ratio = 0.0
    while total:
        # What is missing falls in straight pieces as the ratio rises, so Newton's steps end at the exact place.
        want, have = fitted.where(F.col("fitted") > F.col("tokens") * ratio).agg(F.sum("fitted"), F.sum("tokens")).first()
        better = (want - shortfall * total) / have if have else ratio
        if better <= ratio * (1 + 1e-9):
            break
        ratio = better
    return ratio or 1.0


def with_chances(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", lang: str = "lang",
                 topic: Column | None = None, targets: dict[str, DataFrame] | None = None, seed: int = 11,
                 out: str = "mix") -> DataFrame:
    """``docs`` with a struct column ``out``: ``topic``, ``tokens``, ``chance`` and ``drawn``.

    Chances are in proportion to what the mix wants of each cell.  Cells with
    too few tokens are kept whole, and :func:`least_ratio` sets where that
    begins, so the drawn documents have the target shares in expectation up to
    ``SHORTFALL``.  The draw hashes
    the key and text with ``seed``: it is the same in every run, and repeated
    rows share their fate.  Null values of a dimension are a group like any
    other; documents without tokens are never drawn.  A column called ``out``
    is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    uniform = F.pmod(F.xxhash64(F.lit(seed), F.col(key), body), F.lit(1 << 40)) / float(1 << 40)
    dimensions = {"source": F.col(source), "lang": F.col(lang), "topic": topic_of(body) if topic is None else topic}
    about = F.struct(*(c.alias(d) for d, c in dimensions.items()), tokens_in(body).alias("tokens"), uniform.alias("at"))
    cells = docs.select(about.alias("m")).groupBy(*(F.col(f"m.{d}").alias(d) for d in dimensions)) \
        .agg(F.sum("m.tokens").alias("tokens"))
    fitted = rake(cells, list(dimensions), targets).withColumn("ratio", F.col("fitted") / F.col("tokens"))
    whole = least_ratio(fitted)
    mine, their, likely = (unused_name(docs, f"{out}_{n}") for n in ("mine", "cell", "chance"))
    chances = fitted.select(F.struct(*dimensions).alias(their), F.least(F.col("ratio") / whole, F.lit(1.0)).alias(likely))
    rows = docs.drop(out).withColumn(mine, about)
    cell = F.struct(*(F.col(f"{mine}.{d}").alias(d) for d in dimensions))
    chance = F.coalesce(likely, F.lit(0.0))
    return rows.join(chances, cell.eqNullSafe(F.col(their)), "left").withColumn(out, F.struct(
        F.col(f"{mine}.topic").alias("topic"), F.col(f"{mine}.tokens").alias("tokens"), chance.alias("chance"),
        ((F.col(f"{mine}.tokens") > 0) & (F.col(f"{mine}.at") < chance)).alias("drawn"))).drop(mine, their, likely)


def draw(docs: DataFrame, **options) -> DataFrame:
    """The drawn documents with their own columns; ``options`` as in :func:`with_chances`."""
    mix = unused_name(docs, "mix")
    return with_chances(docs, out=mix, **options).where(f"{mix}.drawn").drop(mix)
