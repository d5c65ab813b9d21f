"""Leaderboards, ratings, statistics and audits for a coding platform."""
