"""Profiles of landed extracts: sizes, key spellings and date quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epicast.functions.dates import parse_event_day
from epicast.functions.keys import clean_key
from epicast.operators.joins import broadcast_if_small


def table_profile(landed: DataFrame, groups: list[str], key: str = "location") -> DataFrame:
    """Rows per group with the table's column count, first ten column names
    and whether the key column exists."""
    columns = landed.columns
    return landed.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in columns[:10]]).alias("first_columns"),
        F.lit(key in columns).alias("has_key"),
    )


def smallest_keys(df: DataFrame, groups: list[str], key: str, k: int = 5) -> DataFrame:
    """The ``k`` smallest distinct non-null raw values of ``key`` per group,
    in binary order. The rank filter lets Spark keep only a partial top-k per
    task before the shuffle."""
    distinct = df.where(F.col(key).isNotNull()).select(*groups, key).distinct()
    w = Window.partitionBy(*groups).orderBy(key)
    return distinct.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def key_spellings(df: DataFrame, locations: DataFrame, key: str = "location") -> DataFrame:
    """Every raw spelling of ``key`` with its clean form, whether it names a
    place, and its number of rows."""
    spelled = df.groupBy(F.col(key).alias("raw_key")).agg(F.count(F.lit(1)).alias("rows"))
    spelled = spelled.withColumn("clean_key", clean_key("raw_key"))
    dim = broadcast_if_small(locations.select(F.col("location").alias("__place"), F.lit(True).alias("__known")))
    out = spelled.join(dim, spelled["clean_key"] == dim["__place"], "left")
    return out.select(
        "raw_key", "clean_key", F.coalesce(F.col("__known"), F.lit(False)).alias("known"), "rows"
    )


def date_quality(df: DataFrame, groups: list[str], date_col: str = "event_date", year_col: str = "year") -> DataFrame:
    """Missing, malformed and other-year event dates per group, with the span
    of the valid ones."""
    day = parse_event_day(date_col)
    missing = F.col(date_col).isNull() | (F.col(date_col) == "")
    staged = df.select(*groups, F.col(year_col).alias("__file_year"), missing.alias("__missing"), day.alias("__day"))
    return staged.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("__missing")).alias("missing_date"),
        F.count_if(~F.col("__missing") & F.col("__day").isNull()).alias("invalid_date"),
        F.count_if(F.col("__day").isNotNull() & (F.year("__day") != F.col("__file_year"))).alias("other_year"),
        F.min("__day").alias("first_day"),
        F.max("__day").alias("last_day"),
    )


def approx_key_cardinality(df: DataFrame, groups: list[str], key: str = "location", rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct raw keys per group."""
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key, rsd).cast("long").alias("approx_keys"),
    )


def spelling_counts(df: DataFrame, places: DataFrame, groups: list[str], key: str = "location") -> DataFrame:
    """Per group and place: rows spelling its code in six digits, as seven
    digits (code plus one more character) and as float text (code + '.0').

    Every place of ``places`` appears for every group, zero counts included.
    The grid is built by exploding the place codes (a scalar subquery over
    the place table) beside each group's totals. Rows are counted per raw key
    first, so only distinct keys are cleaned and compared.
    """
    keyed = df.groupBy(*groups, key).agg(F.count(F.lit(1)).alias("__n"))
    staged = keyed.select(*groups, clean_key(key).alias("__clean"), "__n")
    # Each clean value is read as every spelling that applies to it.
    candidates = staged.where(F.col("__clean").isNotNull()).select(
        *groups,
        "__n",
        F.explode(
            F.array_compact(
                F.array(
                    F.struct(F.col("__clean").alias("code"), F.lit("six").alias("kind")),
                    F.when(
                        F.length("__clean") == 7,
                        F.struct(F.substring("__clean", 1, 6).alias("code"), F.lit("seven").alias("kind")),
                    ),
                    F.when(
                        F.col("__clean").endswith(".0"),
                        F.struct(F.expr("left(__clean, length(__clean) - 2)").alias("code"), F.lit("float").alias("kind")),
                    ),
                )
            )
        ).alias("c"),
    ).select(*groups, "__n", F.col("c.code").alias("code"), F.col("c.kind").alias("kind"))
    dim = broadcast_if_small(places.select(F.col("location").alias("code")))
    counted = candidates.join(dim, "code", "left_semi").groupBy(*groups, "code").agg(
        F.sum(F.when(F.col("kind") == "six", F.col("__n"))).alias("six_digit"),
        F.sum(F.when(F.col("kind") == "seven", F.col("__n"))).alias("seven_digit"),
        F.sum(F.when(F.col("kind") == "float", F.col("__n"))).alias("float_text"),
    )
    totals = keyed.groupBy(*groups).agg(F.sum("__n").alias("rows_total"))
    codes = places.select(F.sort_array(F.collect_list("location"))).scalar()
    grid = totals.select(*groups, "rows_total", F.explode(codes).alias("code"))
    out = grid.join(counted, [*groups, "code"], "left")
    return out.select(
        *groups,
        F.col("code").alias("location"),
        "rows_total",
        F.coalesce("six_digit", F.lit(0)).alias("six_digit"),
        F.coalesce("seven_digit", F.lit(0)).alias("seven_digit"),
        F.coalesce("float_text", F.lit(0)).alias("float_text"),
    )
