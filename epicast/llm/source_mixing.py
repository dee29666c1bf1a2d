"""Mixing document sources to target weights.

Shares of tokens are raised to an exponent between 0 (all sources alike) and
1 (as they are). The exponent is the smallest that repeats no source more
often than allowed and, if asked for, brings the mix down to a given entropy;
bisection finds it. The weights are then realised in blocks: every block of a
source is a permutation of all its documents, and the last one ends where the
source's token budget is spent.

All of it is column expressions. Documents never gather by source: the end of
a last block is found from sums over ranges of the permutation and then within
a single range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epicast.operators.joins import broadcast_if_small
from epicast.sources.steps import saved

MAX_REPEATS = 4.0
# Documents in a range of the permutation, on average.
RANGE_ROWS = 1000
_STEPS = 40


def _source(column: str) -> Column:
    """A key for the source that tells null from every name."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("null"))


def _marked(docs: DataFrame, id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def source_weights(sizes: DataFrame, budget: float | None, max_repeats: float, entropy: float | None) -> DataFrame:
    """Weight and token budget of every source.

    ``sizes`` has ``source_key``, ``tokens`` and ``rows``, one row per source.
    """
    table = sizes.agg(F.collect_list(F.struct("source_key", "tokens", "rows")).alias("sources"), F.sum("tokens").alias("total"))
    table = table.withColumn("budget", F.lit(budget).cast("double") if budget else F.col("total").cast("double"))

    def summed(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    def powers(exponent: Column) -> Column:
        return F.transform("sources", lambda s: F.pow(s["tokens"] / F.col("total"), exponent))

    def fits(exponent: Column) -> Column:
        whole = summed(powers(exponent))
        repeats = F.array_max(
            F.transform("sources", lambda s: F.pow(s["tokens"] / F.col("total"), exponent) / s["tokens"])
        ) * F.col("budget") / whole
        # a budget beyond the limit for all sources is repeated evenly
        good = repeats <= F.greatest(F.lit(max_repeats), F.col("budget") / F.col("total") * 1.000001)
        if entropy is not None:
            spread = F.log(whole) - summed(F.transform(powers(exponent), lambda p: p * F.log(p))) / whole
            good = good & (spread <= entropy)
        return good

    def halve(range_: Column, _: Column) -> Column:
        middle = (range_["low"] + range_["high"]) / 2
        good = fits(middle)
        return F.struct(F.when(good, range_["low"]).otherwise(middle).alias("low"), F.when(good, middle).otherwise(range_["high"]).alias("high"))

    steps = F.sequence(F.lit(1), F.lit(_STEPS))
    found = F.reduce(steps, F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high")), lambda r, i: halve(r, i), lambda r: r["high"])
    table = table.withColumn("exponent", found).withColumn("whole", summed(powers(F.col("exponent"))))
    return table.select("total", "budget", "exponent", "whole", F.explode("sources").alias("s")).select(
        F.col("s.source_key").alias("source_key"),
        F.col("s.tokens").alias("tokens"),
        F.col("s.rows").alias("rows"),
        "exponent",
        (F.pow(F.col("s.tokens") / F.col("total"), F.col("exponent")) / F.col("whole")).alias("weight"),
        (F.pow(F.col("s.tokens") / F.col("total"), F.col("exponent")) / F.col("whole") * F.col("budget")).alias("quota"),
    )


def mixing_plan(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    budget: float | None = None,
    max_repeats: float = MAX_REPEATS,
    entropy: float | None = None,
) -> tuple[DataFrame, DataFrame]:
    """What :func:`mixed` needs: the plan of every source and the sizes of all rows.

    ``budget`` is the number of tokens of the mix (default: as many as the
    documents have), ``entropy`` its largest entropy over sources in nats.
    """
    words = F.greatest(F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1))
    rows = docs.select(
        F.col(id_col), F.col(source_col), _source(source_col).alias("source_key"), _marked(docs, id_col, text_col).alias("mark"), words.cast("long").alias("n_tokens")
    )
    rows = saved(rows, "row_sizes")
    sizes = rows.groupBy("source_key").agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("rows"))
    plan = source_weights(sizes, budget, max_repeats, entropy)
    plan = plan.withColumn("full_blocks", F.floor(F.col("quota") / F.col("tokens") + 1e-9).cast("long"))
    plan = saved(plan.withColumn("rest", F.greatest(F.col("quota") - F.col("full_blocks") * F.col("tokens"), F.lit(0.0))), "weights")

    # The last block of a source: ranges of its permutation, then single rows.
    placed = rows.select("source_key", "mark", "n_tokens").join(broadcast_if_small(plan.select("source_key", "rows", "full_blocks", "rest")), "source_key")
    placed = placed.withColumn("place", _place(F.col("mark"), F.col("full_blocks")))
    placed = placed.withColumn("range", F.floor(F.col("place") * F.ceil(F.col("rows") / RANGE_ROWS)))
    ranges = placed.groupBy("source_key", "range", "rest").agg(F.sum("n_tokens").alias("sum"))
    before = F.coalesce(F.sum("sum").over(Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = ranges.withColumn("before", before).where("before <= rest and before + sum > rest").select("source_key", "range", "before")
    within = placed.join(last, ["source_key", "range"])
    used = F.col("before") + F.sum("n_tokens").over(Window.partitionBy("source_key", "range").orderBy("place"))
    over = within.withColumn("used", used).where("used > rest").groupBy("source_key").agg(F.min("place").alias("end"))
    plan = plan.join(over, "source_key", "left").withColumn("end", F.coalesce("end", F.when(F.col("rest") > 0, 1.0).otherwise(0.0)))
    return saved(plan, "plan"), rows


def _place(mark: Column, block: Column) -> Column:
    """Place of a row in the permutation of a block, from 0 up to 1."""
    return F.pmod(F.xxhash64(mark, block), F.lit(1 << 52)) / float(1 << 52)


def mixed(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeats ``rows`` (with ``source_key`` and ``mark``) as the plan asks for.

    Adds ``mix_block``, ``mix_place`` and ``mix_weight``; ordered by block and
    place, every block is a random order of all sources.
    """
    plan = broadcast_if_small(plan.select("source_key", "full_blocks", "end", F.col("weight").alias("mix_weight")))
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("full_blocks")))
    return (
        rows.join(plan, "source_key")
        .select("*", blocks.alias("mix_block"))
        .withColumn("mix_place", _place(F.col("mark"), F.col("mix_block")))
        .where("mix_block < full_blocks or mix_place < end")
        .drop("full_blocks", "end", "source_key", "mark")
    )


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """All columns of ``docs`` with its rows repeated or left out to meet the
    weights; see :func:`mixing_plan` for the options.

    A null source is a source of its own. Empty texts count as one token.
    Equal rows share one place and are in or out together. An empty table
    gives an empty result. Columns of ``docs`` named ``mix_block``,
    ``mix_place`` or ``mix_weight`` are replaced.
    """
    plan, _ = mixing_plan(docs, id_col, text_col, source_col, **options)
    docs = docs.drop("mix_block", "mix_place", "mix_weight")
    # the documents travel as one column, so that their names cannot clash with the plan's
    rows = docs.select(F.struct("*").alias("doc"), _source(source_col).alias("source_key"), _marked(docs, id_col, text_col).alias("mark"))
    return mixed(rows, plan).select("doc.*", "mix_weight", "mix_block", "mix_place")
