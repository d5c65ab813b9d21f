"""Idempotent incremental merges into stored tables.

Each table tracks which rows it has merged. Loads may therefore be replayed, overlap or arrive out
of order, and every row is still counted exactly once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    expr,
    lit,
    shiftright,
    struct,
    trunc,
)

from podium.coding.ratings import compute_rating_deltas, rating_merge_exprs
from podium.functions.records import PROBLEM
from podium.functions.times import calendar_date
from podium.rules import RATING_RULES, RatingRules
from podium.sources.scratch import materialize, materialize_and_measure
from podium.sources.stored import (
    KeyedTable,
    PartitionedTable,
    last_by_aggregates,
    sum_aggregates,
)

_VERDICT_COLUMNS = ("user_id", "problem_id", "status", "runtime")
_BITMAP_KEY = ["kind", "word"]
_BIT_MASK_SQL = "shiftleft(1L, int(seq & 63))"


def _with_word_index(df: DataFrame) -> DataFrame:
    return df.withColumn("word", shiftright("seq", 6))


def _build_seq_bitmaps(df: DataFrame, *group_cols: str) -> DataFrame:
    """Build row membership bitmaps with one bit per `seq` for each `kind`."""
    return (
        _with_word_index(df)
        .groupBy(*group_cols, *_BITMAP_KEY)
        .agg(expr(f"bit_or({_BIT_MASK_SQL})").alias("bits"))
    )


class _MergeLedger:
    """Tracks the rows merged into a table. An entry takes effect only once its load commits."""

    def __init__(self, table: KeyedTable):
        self._table = table
        self._entries = PartitionedTable(
            table.spark, f"{table.path}/merged_rows", "load"
        )

    def unmerged(self, df: DataFrame) -> DataFrame:
        """Return the rows that have not been merged yet, identified by comparing bitmaps only."""
        if not (loads := self._table.loads()):
            return df
        word_range = struct(F.min("word").alias("first"), F.max("word").alias("last"))
        incoming_bitmaps, (min_word, max_word) = materialize_and_measure(
            _build_seq_bitmaps(df), word_range
        )
        merged_bitmaps = (
            self._entries.read()
            .filter(
                (col("load") < len(loads))
                & col("word").between(lit(min_word), lit(max_word))
            )
            .groupBy(*_BITMAP_KEY)
            .agg(bit_or("bits").alias("merged"))
        )
        new_bitmaps = incoming_bitmaps.join(merged_bitmaps, _BITMAP_KEY, "left")
        new_bitmaps = new_bitmaps.selectExpr(
            *_BITMAP_KEY, "bits & ~coalesce(merged, 0) AS bits"
        ).filter("bits != 0")
        new_rows = (
            _with_word_index(df)
            .join(materialize(new_bitmaps), _BITMAP_KEY)
            .filter(f"bits & {_BIT_MASK_SQL} != 0")
        )
        return new_rows.select(*df.columns)

    def merge(self, load_name: str, df: DataFrame, bitmaps: DataFrame) -> None:
        """Upsert a load, adding a numeric suffix to its name if it is already in use."""
        loads = self._table.loads()
        self._entries.replace(len(loads), bitmaps.select(*_BITMAP_KEY, "bits"))
        self._table.upsert(
            f"{load_name}+{len(loads)}" if load_name in loads else load_name, df
        )


def merge_monthly_ratings(
    submissions: DataFrame, output: str, rules: RatingRules = RATING_RULES
) -> DataFrame:
    """Merge new submissions into the stored ratings, one calendar month at a time.

    Previously merged submissions are not required. Supports partial months and late-arriving rows.
    """
    months_sql = "array_distinct(flatten(collect_list(active_months)))"
    merge_exprs = {
        **rating_merge_exprs(rules),
        "active_months": months_sql,
        "months": f"size({months_sql})",
        "last_month": f"array_max({months_sql})",
    }
    table = KeyedTable(submissions.sparkSession, output, ["user_id"], merge_exprs)
    ledger = _MergeLedger(table)
    month = trunc(calendar_date("sent_at"), "month").alias("month")
    deltas = compute_rating_deltas(submissions, rules).select(
        "kind", "seq", "user_id", "delta", month
    )
    new_deltas = ledger.unmerged(deltas)
    # Aggregate all new months at once and partition by month, so each load reads one partition.
    bitmaps = materialize(
        _build_seq_bitmaps(new_deltas, "month"), partition_by=["month"]
    )
    monthly_totals = materialize(
        new_deltas.groupBy("user_id", "month")
        .agg(count("*").alias("submissions"), F.sum("delta").alias("delta"))
        .selectExpr("*", "array(left(string(month), 7)) AS active_months"),
        partition_by=["month"],
    )
    for (month_start,) in sorted(monthly_totals.select("month").distinct().collect()):
        in_month = col("month") == month_start
        ledger.merge(
            month_start.isoformat()[:7],
            monthly_totals.filter(in_month),
            bitmaps.filter(in_month),
        )
    return table.read_or_empty(monthly_totals).drop("delta", "active_months")


def upsert_verdicts(batch: DataFrame, output: str) -> DataFrame:
    """Upsert a batch of practice rows, keeping the latest row per submission.

    The latest `sent_at` wins, regardless of arrival order. The table is `<output>/verdicts`; rows
    without a submission id go to `<output>/unidentified`.
    """
    spark = batch.sparkSession
    merge_exprs = {
        **last_by_aggregates(["sent_at", "seq"], *_VERDICT_COLUMNS),
        **sum_aggregates("deliveries"),
        # Comparing min and max detects a status change without storing the set of statuses.
        "lowest_status": "min(lowest_status)",
        "highest_status": "max(highest_status)",
        "rejudged": "NOT min(lowest_status) <=> max(highest_status)",
    }
    table = KeyedTable(
        spark, f"{output}/verdicts", ["submission_id"], merge_exprs, max_deltas=8
    )
    ledger = _MergeLedger(table)
    batch = ledger.unmerged(batch.withColumn("kind", lit(PROBLEM)))
    deliveries = batch.filter("submission_id IS NOT NULL").selectExpr(
        "*", "1 AS deliveries", "status AS lowest_status", "status AS highest_status"
    )

    last_seq = batch.agg(F.max("seq")).first()[0]
    if last_seq is not None:
        unidentified = PartitionedTable(spark, f"{output}/unidentified", "load")
        unidentified.replace(
            len(table.loads()), batch.filter("submission_id IS NULL").drop("kind")
        )
        ledger.merge(str(last_seq), deliveries, _build_seq_bitmaps(batch))
    current = table.read_or_empty(deliveries)
    return current.select(
        "submission_id", "seq", "sent_at", *_VERDICT_COLUMNS, "deliveries", "rejudged"
    )
