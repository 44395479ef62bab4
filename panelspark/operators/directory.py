"""One standard country name for each location.

Sources spell a country in several ways: with spaces around it, in capitals, or with accents
as separate characters.  Names are compared under a Unicode collation that ignores case
and composition, and each country gets its most frequent spelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark import schema as S

#: Ignores letter case and whether an accented letter is one character or two; accents count.
SAME_NAME = "UNICODE_CI"


def trimmed_name(name: Column | str) -> Column:
    """``name`` without white space around it; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""), F.lit(""))


def standard_names(counts: DataFrame) -> DataFrame:
    """``name`` and its country's ``standard`` name, from ``name`` and ``n_lines`` (one row or more per name).

    The standard name is the spelling on most lines, ties to the smallest in code point order.
    """
    spellings = counts.where("name IS NOT NULL").groupBy("name").agg(F.sum("n_lines").alias("n"))
    # One row per spelling from here on.
    country = Window.partitionBy(F.collate("name", SAME_NAME)).orderBy(F.desc("n"), "name")
    return spellings.select("name", F.first("name").over(country).alias("standard"))


def location_directory(reports: DataFrame) -> DataFrame:
    """One row per non-NULL ``location_key`` with its standard ``country_name``.

    A location belongs to the country that most of its lines name, ties to the smallest
    standard name; it is ``'Unknown'`` if none names one.  ``n_lines`` counts its lines,
    ``n_unnamed`` those without a country and ``n_other`` those naming another one.
    """
    counts = (reports.groupBy(S.LOCATION, trimmed_name(S.COUNTRY).alias("name"))
              .agg(F.count(F.lit(1)).alias("n_lines")))
    named = (counts.where(F.col(S.LOCATION).isNotNull()).join(standard_names(counts), "name", "left")
             .groupBy(S.LOCATION, "standard").agg(F.sum("n_lines").alias("n")))
    unnamed = F.col("standard").isNull()
    most = F.min(F.when(~unnamed, F.struct((-F.col("n")).alias("less"), "standard")))
    return (named.groupBy(S.LOCATION)
            .agg(most.alias("most"), F.sum("n").alias("n_lines"),
                 F.coalesce(F.sum(F.when(unnamed, F.col("n"))), F.lit(0)).alias("n_unnamed"))
            .select(S.LOCATION, F.coalesce("most.standard", F.lit(S.UNKNOWN)).alias(S.COUNTRY), "n_lines", "n_unnamed",
                    (F.col("n_lines") - F.col("n_unnamed") + F.coalesce("most.less", F.lit(0))).alias("n_other")))


def with_standard_country(reports: DataFrame, directory: DataFrame) -> DataFrame:
    """``reports`` with one spelling of every ``country_name``.

    A row gets the name that ``directory`` gives its location; without one, its own name in the
    directory's spelling, or trimmed where no location bears it.
    """
    own = trimmed_name(S.COUNTRY)
    locations = directory.where(F.col(S.COUNTRY) != S.UNKNOWN).select(S.LOCATION, F.col(S.COUNTRY).alias("_by_location"))
    countries = locations.select(F.col("_by_location").alias("_by_name")).distinct()
    same = F.collate(own, SAME_NAME) == F.collate("_by_name", SAME_NAME)
    name = F.coalesce("_by_location", "_by_name", own, F.lit(S.UNKNOWN))
    # Joined by country, all rows of a large country would meet in one task.  So each location's
    # spellings are looked up first, and the rows take their names from there.
    names = (reports.select(S.LOCATION, S.COUNTRY).distinct()
             .join(locations, S.LOCATION, "left").join(countries, same, "left")
             .select(F.col(S.LOCATION).alias("_location"), F.col(S.COUNTRY).alias("_spelling"), name.alias("_name")))
    spelled = F.col(S.LOCATION).eqNullSafe(F.col("_location")) & F.col(S.COUNTRY).eqNullSafe(F.col("_spelling"))
    return reports.join(names, spelled).withColumn(S.COUNTRY, F.col("_name")).select(*reports.columns)
