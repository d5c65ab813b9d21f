"""Games jobs that read CSV files or maintain stored tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from podium.concurrency import run_concurrently
from podium.functions.text import upper_strings
from podium.games import rankings
from podium.games.awards import (
    COMPETITOR_KEY,
    TOTAL_COLUMNS,
    compute_athlete_totals,
    get_awarded_entries,
    build_awards_with_coach,
    sum_columns,
)
from podium.games.data import Games, union_editions
from podium.operators.nesting import ordered_list
from podium.operators.profiling import profile
from podium.rules import MEDAL_POINTS, MedalPoints
from podium.sources import schemas
from podium.sources.csv_files import (
    HEADER_ALIASES,
    CORRUPT_RECORD_COL,
    apply_types,
    infer_column_types,
    read_csv,
    read_csv_text,
    write_csv,
)
from podium.sources.scratch import materialize
from podium.sources.stored import PartitionedTable, StoredTable
from podium.sources.tables import read_table


def export_csv(
    spark: SparkSession,
    data_dir: str,
    output: str,
    table_names: Iterable[str] = schemas.GAMES_TABLES,
    spellings: Mapping[str, str] = HEADER_ALIASES,
) -> dict[str, str]:
    """Export Parquet tables as CSV files with headers and return their paths by table name."""
    paths = {name: f"{output}/{name}.csv" for name in table_names}

    def export_table(name: str) -> None:
        write_csv(read_table(spark, data_dir, name), paths[name], spellings)

    run_concurrently(spark, export_table, paths)
    return paths


def read_games_csv(
    spark: SparkSession,
    paths: Mapping[str, str],
    points: MedalPoints = MEDAL_POINTS,
    multiline: bool = False,
) -> Games:
    """Read the Games from CSV paths keyed by table name; fail fast on a missing file or bad header.

    A malformed height or birth date becomes null; the row is kept, so its medals still count.
    """

    def read_csv_table(name: str) -> DataFrame:
        return read_csv(spark, paths[name], schemas.get_schema(name), multiline).drop(
            CORRUPT_RECORD_COL
        )

    tables = dict(zip(paths, run_concurrently(spark, read_csv_table, paths)))
    return Games(tables.__getitem__, points)


def build_ranking_lists(games: Games) -> DataFrame:
    """Return the ranked lists of best athletes and top coaches in a single DataFrame."""
    projected = get_awarded_entries(games).select(
        *COMPETITOR_KEY, "country", "coach_id", *TOTAL_COLUMNS
    )
    awarded_entries = materialize(projected)
    athletes = rankings.find_best_athletes(awarded_entries).selectExpr(
        "'athletes' AS list_name", "position", "sport AS scope", "name", "total_score"
    )
    coaches = rankings.find_top_coaches(awarded_entries, games.coaches).selectExpr(
        "'coaches' AS list_name", "position", "country", "coach_name", "total_score"
    )
    return athletes.union(coaches)


def write_ranking_report(ranking_lists: DataFrame, output: str) -> DataFrame:
    """Write one JSON record with `athletes` and `coaches` name arrays; return the stored record."""
    name_arrays = [
        ordered_list("name", ["position"], col("list_name") == list_name).alias(
            list_name
        )
        for list_name in ("athletes", "coaches")
    ]
    return StoredTable(ranking_lists.sparkSession, output, "json").replace(
        ranking_lists.agg(*name_arrays)
    )


def run_medal_rankings(
    spark: SparkSession,
    athletes_2012: str,
    athletes_2016: str,
    athletes_2020: str,
    coaches: str,
    medals: str,
    output: str,
    multiline: bool = False,
) -> DataFrame:
    """Write the ranking report from five CSV files and return the ranked rows with their scores."""
    paths = (athletes_2012, athletes_2016, athletes_2020, coaches, medals)
    games = read_games_csv(
        spark, dict(zip(schemas.GAMES_TABLES, paths)), multiline=multiline
    )
    ranking_lists = materialize(build_ranking_lists(games))
    write_ranking_report(ranking_lists, output)
    return ranking_lists


def load_editions(
    spark: SparkSession, paths: Mapping[int, str], output: str, multiline: bool = False
) -> DataFrame:
    """Load yearly athlete files into `<output>/athletes`, overwriting only those year partitions.

    Malformed rows are quarantined in `<output>/unreadable`. Returns athletes for all stored years.
    """
    athletes = PartitionedTable(spark, f"{output}/athletes", "year")
    quarantine = PartitionedTable(spark, f"{output}/unreadable", "year")
    editions = {
        year: read_csv(spark, path, schemas.ATHLETES, multiline)
        for year, path in paths.items()
    }

    def load_year(year: int) -> None:
        df = editions[year]
        is_valid = isnull(CORRUPT_RECORD_COL)
        quarantine.replace(year, df.filter(~is_valid))
        athletes.replace(
            year, upper_strings(df.filter(is_valid).drop(CORRUPT_RECORD_COL))
        )

    run_concurrently(spark, load_year, editions)
    return athletes.read()


def load_with_inferred_schema(
    spark: SparkSession,
    athletes_2012: str,
    athletes_2016: str,
    athletes_2020: str,
    coaches: str,
    medals: str,
    output: str,
    multiline: bool = False,
) -> DataFrame:
    """Load five CSV files with inferred schemas into `<output>/athletes`, `coaches` and `medals`.

    Each column gets the narrowest type that fits across its files, and strings are uppercased. A
    column missing from a yearly file is null for that year. Returns a profile of the stored tables.
    """
    paths = (athletes_2012, athletes_2016, athletes_2020, coaches, medals)
    *editions, raw_coaches, raw_medals = run_concurrently(
        spark, lambda path: read_csv_text(spark, path, multiline), paths
    )
    raw_athletes = union_editions(dict(zip(schemas.ATHLETE_TABLES, editions)))
    raw_tables = {
        "athletes": raw_athletes,
        "coaches": raw_coaches,
        "medals": raw_medals,
    }
    column_types = infer_column_types(
        {**raw_tables, "athletes": raw_athletes.drop("year")}
    )

    def write_typed_table(name: str) -> DataFrame:
        typed = upper_strings(apply_types(raw_tables[name], column_types[name]))
        return StoredTable(spark, f"{output}/{name}").replace(typed)

    return profile(
        dict(zip(raw_tables, run_concurrently(spark, write_typed_table, raw_tables)))
    )


def write_awards(games: Games, output: str) -> DataFrame:
    """Overwrite the awards fact table, partitioned by year, and return it."""
    awards = build_awards_with_coach(games)
    stored = StoredTable(awards.sparkSession, output).replace(
        awards, partition_by=["year"]
    )
    return stored.select(*awards.columns)


def merge_games(games: Games, output: str) -> DataFrame:
    """Incrementally merge `games` into the stored athlete totals, skipping years already merged.

    `previous_score` and `outcome` record how the latest merge affected each competitor.
    """
    table = StoredTable(games.medals.sparkSession, output)
    merged_years = {
        int(year) for load_id in table.loads() for year in load_id.split("+")
    }
    new_years = [year for year in games.years if year not in merged_years]
    if not new_years:
        return table.read()

    merge_input = compute_athlete_totals(games.only(*new_years)).withColumn(
        "is_new", lit(True)
    )
    if merged_years:
        merge_input = merge_input.unionByName(
            table.read().selectExpr(*COMPETITOR_KEY, *TOTAL_COLUMNS, "false AS is_new")
        )
    outcome = """CASE
        WHEN every(is_new) THEN 'inserted' WHEN any(is_new) THEN 'updated' ELSE 'unchanged' END"""
    totals = merge_input.groupBy(*COMPETITOR_KEY).agg(
        *sum_columns(),
        expr("sum(total_score) FILTER (WHERE NOT is_new)").alias("previous_score"),
        expr(outcome).alias("outcome"),
    )
    return table.replace(totals, load="+".join(map(str, new_years)))
