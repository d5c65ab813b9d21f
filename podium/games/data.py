"""Input tables shared by all Games jobs: uppercased, untrimmed, with the yearly files unioned.

An *entry* is one athlete in one event of one Games.
"""

from collections.abc import Callable, Mapping
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from podium.functions.text import trim_strings, upper_strings
from podium.operators.joins import with_origin
from podium.rules import MEDAL_POINTS, MedalPoints
from podium.sources.tables import read_table


def with_edition_year(athletes: DataFrame, year: int) -> DataFrame:
    """Add a `year` column, since athlete files record the year only in the file name."""
    return athletes.withColumn("year", lit(year))


def union_editions(editions: Mapping[int, DataFrame]) -> DataFrame:
    """Union the yearly athlete tables by column name, keeping duplicates."""
    yearly_dfs = (
        with_edition_year(athletes, year) for year, athletes in editions.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), yearly_dfs
    )


class Games:
    """Entries, medals and coaches for the Games years configured in `points`.

    `open_table` returns the raw table `athletes_<year>`, `medals` or `coaches`. It is called
    lazily, only for the tables that a job uses.
    """

    def __init__(
        self, open_table: Callable[[str], DataFrame], points: MedalPoints = MEDAL_POINTS
    ):
        self.open_table = open_table
        self.points = points

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, points: MedalPoints = MEDAL_POINTS
    ) -> "Games":
        """Load the Games from a directory of Parquet tables."""
        return cls(lambda name: read_table(spark, data_dir, name), points)

    def only(self, *years: int) -> "Games":
        """Return a copy restricted to the given years."""
        return Games(self.open_table, {year: self.points[year] for year in years})

    def with_medals(self, medals: DataFrame) -> "Games":
        """Return a copy with the raw medals table replaced by `medals`."""
        open_original = self.open_table
        return Games(
            lambda name: medals if name == "medals" else open_original(name),
            self.points,
        )

    def trimmed(self) -> "Games":
        """Return a copy with all string columns trimmed."""
        return Games(lambda name: trim_strings(self.open_table(name)), self.points)

    @cached_property
    def traced(self) -> "Games":
        """A copy with an origin column on every table, for joins that may need to salt hot keys."""
        return Games(lambda name: with_origin(self.open_table(name)), self.points)

    @property
    def years(self) -> list[int]:
        return sorted(self.points)

    @property
    def editions(self) -> dict[int, DataFrame]:
        """The raw athlete tables, keyed by year."""
        return {year: self.open_table(f"athletes_{year}") for year in self.years}

    @cached_property
    def entries(self) -> DataFrame:
        return upper_strings(union_editions(self.editions))

    @cached_property
    def medals(self) -> DataFrame:
        """The medals of all years, with `country` renamed to `host` as it is the host country."""
        return upper_strings(self.open_table("medals")).withColumnRenamed(
            "country", "host"
        )

    @cached_property
    def coaches(self) -> DataFrame:
        """The coaches, with `id` and `name` renamed to avoid collisions with athlete columns."""
        coaches = upper_strings(self.open_table("coaches"))
        return coaches.withColumnsRenamed({"id": "coach_id", "name": "coach_name"})
