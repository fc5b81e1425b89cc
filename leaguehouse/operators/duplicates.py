"""Teams that seem to be known under two ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguehouse.operators import flatten


def _plain(text: Column) -> Column:
    """Text without differences in case and white space."""
    return F.trim(F.regexp_replace(F.lower(F.upper(text)), r"(?U)\s+", " "))


def _with_one_left_out(name: Column) -> Column:
    """The name itself, and the name without each one of its characters."""
    without = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1)))
    return F.array_distinct(F.concat(F.array(name), without))


def duplicate_teams(teams: DataFrame, checked: DataFrame) -> DataFrame:
    """Pairs of team ids listed in one country under names at most one edit apart.

    Two such names agree once a character is left out of one or both, so names only meet under such a
    shortened form, and the few that meet are compared. Each different name is compared once, however many ids and listings it has.
    """
    fed = flatten.flatten_teams(checked)
    listings = [rows.select("team_id", _plain(F.col("team_name")).alias("name"), _plain(F.col("country")).alias("country"), F.lit(stored).alias("stored"))
                for rows, stored in ((teams, True), (fed, False))]
    listed = listings[0].unionByName(listings[1]).where("team_id is not null and name <> '' and country <> ''").distinct()
    names = listed.select("country", "name").distinct()
    forms = names.select("country", "name", F.explode(_with_one_left_out(F.col("name"))).alias("form"))
    others = forms.withColumnRenamed("name", "other")
    pairs = (forms.join(others, ["country", "form"]).where("name < other").select("country", "name", "other").distinct()
             .where(F.levenshtein("name", "other", 1) == 1).withColumn("edits", F.lit(1)))
    alike = pairs.unionByName(names.select("country", "name", F.col("name").alias("other"), F.lit(0).alias("edits")))
    ids = listed.select("country", "name", "team_id").distinct()
    one, two = ids.withColumnRenamed("team_id", "x"), ids.withColumnsRenamed({"name": "other", "team_id": "y"})
    found = (alike.join(one, ["country", "name"]).join(two, ["country", "other"]).where("x <> y")
             .groupBy(F.least("x", "y").alias("team_a"), F.greatest("x", "y").alias("team_b")).agg(F.min("edits").alias("edits")))
    stored = teams.select("team_id").distinct()
    for side in ("team_a", "team_b"):
        found = found.join(stored.select(F.col("team_id").alias(side), F.lit(True).alias(f"{side}_stored")), side, "left")
    both = F.col("team_a_stored").isNotNull() & F.col("team_b_stored").isNotNull()
    return found.select("team_a", "team_b", "edits", both.alias("both_stored"))
