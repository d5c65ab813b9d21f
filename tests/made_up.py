"""Synthetic input tables for tests. All names, log lines and malformed payloads are fictional."""

import json
import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from podium.functions.records import RECORD_LAYOUTS
from podium.sources.schemas import GAMES_TABLES, SEASON_TABLES, get_schema

ARCHIVE_TABLES = {
    "problem": "practice_submissions",
    "competition": "contest_submissions",
    "solution": "solution_posts",
}
TABLES = (
    *GAMES_TABLES,
    "platform_log",
    "topic_messages",
    *ARCHIVE_TABLES.values(),
    *SEASON_TABLES,
)
START = datetime(2024, 3, 9, 23)

# These characters sort in opposite orders by code point and by UTF-16 code unit.
WIDE, ASTRAL = chr(0xFF21), chr(0x1F3C5)
NO_BREAK_SPACE = chr(0xA0)
EM_SPACE = chr(0x2003)
ARABIC_SEVEN = chr(0x667)


def write_rows(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write one Parquet file. Missing columns are null; `seq` and `sent_at` get defaults."""
    rows = [{"seq": seq, "sent_at": START, **row} for seq, row in enumerate(rows, 1)]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(get_schema(table))), path)


def write_tables(data_dir: Path, **rows: Sequence[dict]) -> str:
    for table in TABLES:
        write_rows(data_dir / f"{table}.parquet", table, rows.get(table, ()))
    return str(data_dir)


class _RandomDataGenerator(random.Random):
    def pick(self, *values):
        """Return the first value (33%), None (5%), or a uniformly chosen value (62%)."""
        draw = self.random()
        return (
            values[0] if draw < 0.33 else None if draw < 0.38 else self.choice(values)
        )

    def with_repeats(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 12

    def in_arrival_order(self, rows: list[dict]) -> list[dict]:
        sequenced_rows = [
            {**row, "seq": 7 * index - 20} for index, row in enumerate(rows)
        ]
        return self.sample(sequenced_rows, len(sequenced_rows))


def _generate_games_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    pick = rng.pick
    names = [
        "Ana Bell",
        "ana bell",
        "Ana Bell ",
        "Anna Bel",
        "Ñna Bell",
        'Bo "B", Jr',
        "B",
        "",
    ]
    names += [
        WIDE,
        ASTRAL,
        "two\nlines",
        "cr\r\nlf\r",
        "back\\slash\\",
        " #",
        "long" * 200,
    ]

    def pick_athlete_id():
        return pick("a_1", "A_1", "x_1", "a_1 ", *(f"a_{n}" for n in range(2, 14)))

    def pick_coach_id():
        return pick("c_1", "C_2", "x_1", *(f"c_{n}" for n in range(2, 12)))

    def pick_sport():
        return pick("judo", "Judo", "polo", "polo ", "pélota")

    def pick_event():
        return pick("men's 1,000", "final", " final", "FINAL")

    def make_athlete_row():
        return {
            "id": pick_athlete_id(),
            "name": pick(*names),
            "dob": pick(date(1990, 1, 1), date(1992, 2, 29)),
            "height_m": pick(1.8, 0.0, 1e21, 1e-7),
            "weight_kg": pick(70, -1),
            "sport": pick_sport(),
            "country": pick(
                "China", "india", "uSa", "usa ", "All", "Unknown", "Quelle, North"
            ),
            "num_followers": pick(10, -5, 2**31 - 1),
            "num_articles": pick(0, 3),
            "personal_best": pick(50.5, 61.25, math.inf, -math.inf, math.nan),
            "event": pick_event(),
            "coach_id": pick_coach_id(),
        }

    def make_medal_row():
        return {
            "id": pick(pick_athlete_id(), pick_athlete_id(), "a_99"),
            "sport": pick_sport(),
            "event": pick_event(),
            "year": pick(2012, 2016, 2020, 2016, 2020, 2008),
            "country": pick("Hostia", ""),
            "medal": pick(
                "gold", "Silver", "BRONZE", "bronze", "gold ", "diploma", " "
            ),
        }

    def make_coach_row():
        return {
            "id": pick_coach_id(),
            "name": pick(*names),
            "sport": pick_sport(),
            "country": "Elsewhere",
        }

    table_specs = dict(
        zip(
            GAMES_TABLES,
            [(make_athlete_row, 90)] * 3
            + [(make_coach_row, 20), (make_medal_row, 200)],
        )
    )
    return {
        table: rng.with_repeats([make_row() for _ in range(row_count)])
        for table, (make_row, row_count) in table_specs.items()
    }


def _generate_record(rng: _RandomDataGenerator) -> dict:
    """Generate a record. Prime runtimes avoid near-integer sums, where summation order matters."""
    pick = rng.pick
    delay = timedelta(
        days=rng.choice([0, 0, 1, 2, 9, 30, -20]),
        minutes=30 * rng.randrange(10),
        microseconds=rng.choice([0, 0, 1]),
    )
    return {
        "sent_at": START + delay,
        "competition_id": pick("c_1", "c_2", "c_10", 'c"}', f"c_{delay.days}d"),
        "user_id": pick(
            "u_9", "", WIDE, ASTRAL, 'u"\\', *(f"u_{n}" for n in range(10, 24))
        ),
        "problem_id": pick(*(f"p_{n}" for n in range(14))),
        "category": pick("Graphs", "graphs", "Stacks&Queues", "all", ""),
        "difficulty": pick("Easy", "Medium", "Hard", "easy"),
        "submission_id": pick("s_1", "", *(f"s_{n}" for n in range(2, 30))),
        "status": pick("Passed", "Passed", "TLE", "Failed", "passed"),
        "language": pick("C++", "c++", "Añil", ""),
        "runtime": pick(331, 1999, 557, 0, -733),
        "time_taken": pick(0, 5, 39, 400),
        "upvotes": pick(3, 0, 7, -2),
    }


def _tokens(rng: _RandomDataGenerator) -> list[str]:
    kind = rng.choice(list(RECORD_LAYOUTS))
    record = _generate_record(rng)
    tokens = [
        kind,
        *(
            "" if record[name] is None else str(record[name])
            for name in RECORD_LAYOUTS[kind]
        ),
    ]
    numeric_edge_cases = [
        "+331",
        "00557",
        "7.5",
        "1e3",
        "1_0",
        ARABIC_SEVEN,
        str(2**63),
        "-",
        "\t5",
    ]
    variants = [
        tokens[:-1],
        [*tokens, "extra"],
        [*tokens[:-1], rng.choice(numeric_edge_cases)],
        [*tokens[:-2], rng.choice(numeric_edge_cases), tokens[-1]],
        [kind, "", *tokens[1:]],
        [kind.title(), *tokens[1:]],
        rng.choice([[""], ["eof"], ["#", "before", "EOF"], ["EOFX"]]),
    ]
    return tokens if rng.random() < 0.7 else rng.choice(variants)


def _generate_feed_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    records = [_tokens(rng) for _ in range(400)]
    records[360:360] = [["EOF", "extra"]]
    records[380:380] = [["EOF"]]
    padding = ["", "", "", " ", "\t", "\r", NO_BREAK_SPACE, EM_SPACE]
    log_rows = [
        {"line": rng.choice(padding) + " ".join(r) + rng.choice(padding)}
        for r in records
    ]

    malformed_payloads = [
        None,
        b"",
        b"[]",
        b'{"a": "b"}',
        b'["EOF"',
        b'["\xff"]',
        b'["EOF", 1]',
        b'"EOF"',
    ]
    malformed_payloads += [
        b'["EOF", null]',
        b'[["EOF"]]',
        b'["EOF"] x',
        b"['EOF']",
        b'["EOF"]["EOF"]',
    ]
    messages = [
        {
            "topic": topic,
            "payload": (
                json.dumps(tokens, ensure_ascii=rng.random() < 0.5).encode()
                if tokens[0] == "EOF" or rng.random() < 0.9
                else rng.choice(malformed_payloads)
            ),
        }
        for tokens in records
        for topic in ("problems", "competitions", "users", "stray/topic")
        if topic in ("users", f"{tokens[0]}s")
        or tokens[0] == "EOF"
        or rng.random() < 0.1
    ]
    return {
        "platform_log": rng.in_arrival_order(log_rows),
        "topic_messages": rng.in_arrival_order(messages),
    }


def _generate_season_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    events = [
        {**_generate_record(rng), "kind": rng.choice(list(RECORD_LAYOUTS))}
        for _ in range(600)
    ]
    reviews = [
        {
            "review_id": 3 * index,
            "decided_at": datetime(2024, 10, 14) + timedelta(days=index),
            "user_id": rng.pick("nobody", *(event["user_id"] for event in events[:40])),
            "outcome": rng.pick(
                "cleared", "gaming", "GAMING", "Cleared", "inconclusive", ""
            ),
        }
        for index in range(50)
    ]
    return dict(
        zip(SEASON_TABLES, (rng.in_arrival_order(rng.with_repeats(events)), reviews))
    )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate small tables with ties, duplicates, nulls, hot keys, unusual text and boundary times."""
    rng = _RandomDataGenerator(seed)
    archive = {
        table: rng.in_arrival_order(
            rng.with_repeats([_generate_record(rng) for _ in range(row_count)])
        )
        for table, row_count in zip(ARCHIVE_TABLES.values(), (900, 400, 120))
    }
    return {
        **_generate_games_tables(rng),
        **_generate_feed_tables(rng),
        **archive,
        **_generate_season_tables(rng),
    }
