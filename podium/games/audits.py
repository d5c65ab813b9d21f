"""Data quality audits for rows that the rankings drop or double-count by using uncleaned input."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    lit,
    trim,
    when,
)

from podium.games.awards import COACH_KEY, RESULT_KEY, compute_medal_tallies
from podium.games.data import Games
from podium.operators.edit_distance import close_texts
from podium.operators.joins import flag_matches, pair_join, skew_join
from podium.sources.scratch import materialize


def unmatched_medals(games: Games) -> DataFrame:
    """Return medals that match no entry, with the first failing join key check as `reason`."""
    medals = games.medals.select(*RESULT_KEY, "medal")
    entry_keys = games.entries.select(*RESULT_KEY).distinct()
    unmatched = materialize(skew_join(medals, entry_keys, RESULT_KEY, "left_anti"))
    flagged = flag_matches(
        unmatched,
        games.entries,
        took_part=["id", "year"],
        in_sport=["id", "year", "sport"],
    )
    reason = (
        when(expr(" OR ".join(f"{key} IS NULL" for key in RESULT_KEY)), "null_key")
        .when(~col("year").isin(games.years), "other_year")
        .when(~col("took_part"), "unknown_athlete")
        .when(~col("in_sport"), "other_sport")
        .otherwise("other_event")
    )
    return flagged.select(*RESULT_KEY, "medal", reason.alias("reason"))


def coach_link_audit(games: Games) -> DataFrame:
    """Return the (coach, sport) keys in entries that do not match exactly one coach row."""
    references = games.entries.groupBy(*COACH_KEY).agg(
        count("*").alias("entries"), count_distinct("id").alias("athletes")
    )
    coach_counts = games.coaches.groupBy(*COACH_KEY).agg(count("*").alias("coach_rows"))
    known_ids = (
        games.coaches.select("coach_id").distinct().withColumn("known", lit(True))
    )
    reason = """CASE
        WHEN coach_id IS NULL THEN 'no_coach'
        WHEN known IS NULL THEN 'unknown_coach'
        WHEN coach_rows = 0 THEN 'other_sport'
        ELSE 'repeated_coach' END"""
    return (
        references.join(coach_counts, list(COACH_KEY), "left")
        .fillna({"coach_rows": 0})
        .filter("coach_rows != 1")
        .join(known_ids, "coach_id", "left")
        .selectExpr(*references.columns, "coach_rows", f"{reason} AS reason")
    )


def audit_duplicate_awards(games: Games) -> DataFrame:
    """Return results counted more than once, with the excess score caused by the duplicates."""
    entry_counts = games.entries.groupBy(*RESULT_KEY).agg(
        count("*").alias("entry_rows")
    )
    return (
        entry_counts.join(compute_medal_tallies(games), list(RESULT_KEY))
        .filter("entry_rows > 1 OR awards > 1")
        .selectExpr(
            *entry_counts.columns,
            "awards AS medal_rows",
            "entry_rows * total_score AS counted_score",
            "bigint(best_score) AS single_score",
            "entry_rows * total_score - best_score AS excess_score",
        )
    )


def find_athlete_name_conflicts(games: Games) -> DataFrame:
    """Return all name variants of athlete ids that have more than one.

    The most frequent variant is flagged as `preferred`, with ties broken by the latest year.
    """
    name_variants = materialize(
        games.entries.dropna(subset=["id", "name"])
        .groupBy("id", "name")
        .agg(
            count("*").alias("entries"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    preferred_name = expr("min_by(name, struct(-entries, -last_year, name))")
    conflicts = (
        name_variants.groupBy("id")
        .agg(count("*").alias("spellings"), preferred_name.alias("favourite"))
        .filter("spellings > 1")
    )
    conflicting_names = skew_join(name_variants, conflicts, ["id"])
    return conflicting_names.selectExpr(
        *name_variants.columns, "name = favourite AS preferred"
    )


def find_athlete_duplicate_candidates(games: Games) -> DataFrame:
    """Find id pairs with the same birth date and sport whose names are within edit distance 2."""
    blocking_key = ["dob", "sport"]
    athletes = materialize(
        games.entries.select(*blocking_key, trim("name").alias("name"), "id")
        .dropna()
        .distinct()
    )
    pairs = close_texts(athletes, blocking_key, "name")
    for name_col, id_col in (("text_a", "first"), ("text_b", "second")):
        pairs = pair_join(
            materialize(pairs),
            athletes.toDF(*blocking_key, name_col, id_col),
            [*blocking_key, name_col],
        )
    return (
        pairs.filter("first < second OR (first > second AND distance > 0)")
        .groupBy(
            least("first", "second").alias("id_a"),
            greatest("first", "second").alias("id_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def audit_padded_labels(games: Games) -> DataFrame:
    """Find space-padded join and filter labels, with row counts for padded and trimmed forms."""
    audited_tables = {
        "athletes": games.entries.select("sport", "country", "event"),
        "coaches": games.coaches.select("sport"),
        "medals": games.medals.select("sport", "event", "medal"),
    }
    unpivoted = (
        df.withColumn("source", lit(source)).unpivot(
            "source", None, "column_name", "label"
        )
        for source, df in audited_tables.items()
    )
    column_key = ["source", "column_name"]
    label_counts = materialize(
        reduce(DataFrame.unionByName, unpivoted)
        .groupBy(*column_key, "label")
        .agg(count("*").alias("n_rows"))
    )
    padded = label_counts.withColumn("trimmed", trim("label")).filter(
        "label != trimmed"
    )
    return (
        padded.join(
            label_counts.toDF(*column_key, "trimmed", "clean_rows"),
            [*column_key, "trimmed"],
            "left",
        )
        .fillna({"clean_rows": 0})
        .select(*padded.columns, "clean_rows")
    )
