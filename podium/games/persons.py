"""Entity resolution for athletes who are registered under multiple ids.

Unlike the rankings, this job cleans its input: labels are trimmed and results are deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from podium.games.awards import RESULT_KEY, score_medals
from podium.games.data import Games
from podium.operators.edit_distance import close_texts
from podium.operators.graphs import connected_components
from podium.operators.joins import skew_join
from podium.operators.ranking import mode_per_group
from podium.sources.scratch import materialize
from podium.sources.stored import StoredTable

_BLOCKING_KEY = ["dob", "sport"]
_NAME_VARIANT_KEY = [*_BLOCKING_KEY, "name"]


def _build_match_edges(entries: DataFrame) -> DataFrame:
    """Link matching ids via one representative per name variant, avoiding all-pairs matching."""
    athletes = materialize(entries.select(*_NAME_VARIANT_KEY, "id").dropna().distinct())
    name_variants = materialize(
        athletes.groupBy(*_NAME_VARIANT_KEY).agg(F.min("id").alias("b"))
    )
    exact_edges = skew_join(athletes, name_variants, _NAME_VARIANT_KEY).selectExpr(
        "id AS a", "b"
    )
    fuzzy_matches = fuzzy_edges = materialize(
        close_texts(name_variants, _BLOCKING_KEY, "name").filter("distance > 0")
    )
    for endpoint in ("a", "b"):
        join_key = [*_BLOCKING_KEY, f"text_{endpoint}"]
        fuzzy_edges = skew_join(
            fuzzy_edges,
            name_variants.toDF(*join_key, endpoint),
            join_key,
            like=fuzzy_matches,
        )
    return exact_edges.union(fuzzy_edges.select("a", "b")).filter("a != b")


def resolve_person_ids(entries: DataFrame) -> DataFrame:
    """Map each `id` to a `person_id`, the lowest id in its connected component of matches.

    Entries match if birth date and sport are equal and the names are within edit distance 2.
    """
    components = connected_components(_build_match_edges(entries)).toDF("id", "label")
    canonical_ids = components.groupBy("label").agg(F.min("id").alias("person_id"))
    ids = entries.select("id").dropna().distinct()
    id_mapping = ids.join(skew_join(components, canonical_ids, ["label"]), "id", "left")
    return id_mapping.selectExpr("id", "coalesce(person_id, id) AS person_id")


def _compute_id_scores(entries: DataFrame, medals: DataFrame) -> DataFrame:
    """Compute `id_score` by summing the highest medal score of each result that the id entered.

    Uses a union and one aggregation. In a join, a task would hold a hash table and a sort for each
    side.
    """
    return (
        entries.select(*RESULT_KEY, lit(True).alias("entered"))
        .unionByName(medals.select(*RESULT_KEY, "score"), allowMissingColumns=True)
        .dropna(subset=RESULT_KEY)
        .groupBy(*RESULT_KEY)
        .agg(F.max("entered").alias("entered"), F.max("score").alias("score"))
        .filter("entered AND score IS NOT NULL")
        .groupBy("id")
        .agg(F.sum("score").alias("id_score"))
    )


def resolve_athletes(games: Games, output: str) -> DataFrame:
    """Write and return each id's person, their most frequent name, and the id and person scores."""
    games = games.trimmed()
    entries = games.entries.filter("id IS NOT NULL")
    scores = _compute_id_scores(entries, score_medals(games))
    scored_ids = materialize(
        resolve_person_ids(entries).join(scores, "id", "left").fillna({"id_score": 0})
    )
    name_counts = skew_join(
        entries.groupBy("id", "name").count(), scored_ids, ["id"], like=entries
    )
    canonical_names = mode_per_group(
        name_counts, ["person_id"], "name", weight=col("count")
    )
    person_scores = scored_ids.groupBy("person_id").agg(
        F.sum("id_score").alias("person_score")
    )
    resolved = skew_join(
        scored_ids,
        person_scores.join(canonical_names, "person_id", "left"),
        ["person_id"],
    )
    return StoredTable(scored_ids.sparkSession, output).replace(
        resolved.selectExpr(
            "id", "person_id", "name AS person_name", "id_score", "person_score"
        )
    )
