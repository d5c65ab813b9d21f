"""Scoring rules. Jobs take them as parameters and default to the values defined here."""

from collections.abc import Mapping
from dataclasses import dataclass

MEDALS = ("GOLD", "SILVER", "BRONZE")

MedalPoints = Mapping[int, tuple[int, int, int]]

# Points for gold, silver and bronze at each Games.
MEDAL_POINTS: MedalPoints = {
    2012: (20, 15, 10),
    2016: (12, 8, 6),
    2020: (15, 12, 7),
}
YEARS = tuple(MEDAL_POINTS)
YEARS_BETWEEN_GAMES = 4

# Countries included in the coach report, in output order.
REPORTED_COUNTRIES = ("CHINA", "INDIA", "USA")

PASSED = "Passed"
TIMED_OUT = "TLE"


@dataclass(frozen=True)
class Weights:
    """Weights looked up by exact label match, with a default for unknown and null labels."""

    labels: Mapping[str, float]
    otherwise: float


@dataclass(frozen=True)
class ContestRules:
    """Contest scoring parameters: points = status weight x difficulty weight x speed bonus."""

    status: Weights = Weights({PASSED: 100, TIMED_OUT: 20}, otherwise=0)
    difficulty: Weights = Weights({"Easy": 1, "Medium": 2}, otherwise=3)
    runtime_reward: float = 10000.0
    penalty_per_minute: float = 0.25


@dataclass(frozen=True)
class RatingRules:
    """Rating parameters: delta = k x status weight x difficulty weight + a runtime reward."""

    status: Weights = Weights({PASSED: 1.0, TIMED_OUT: 0.2}, otherwise=-0.3)
    difficulty: Weights = Weights({"Easy": 0.3, "Medium": 0.7}, otherwise=1.0)
    runtime_reward: float = 10000.0
    k: float = 32.0
    initial: float = 1200.0


CONTEST_RULES = ContestRules()
RATING_RULES = RatingRules()
