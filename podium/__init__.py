"""Scores, rankings and live leaderboards for Games results and coding-platform events, on Spark."""

__version__ = "0.1.0"
