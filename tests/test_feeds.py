"""Test incremental ingestion of synthetic directories, single files, broker records and text logs."""

import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from podium.plans import live
from podium.sources.schemas import MESSAGES
from podium.sources.streams import prepare_feed
from tests.helpers import collect_rows
from tests.made_up import write_rows

KAFKA_RECORD_SCHEMA = pa.schema(
    {
        "topic": pa.string(),
        "partition": pa.int32(),
        "offset": pa.int64(),
        "timestamp": pa.timestamp("us", "UTC"),
        "value": pa.binary(),
        "headers": pa.list_(pa.struct({"key": pa.string(), "value": pa.binary()})),
    }
)
EOF_PAYLOAD = b'["\\u0045OF"]'


def make_upvote_payload(upvotes: int) -> bytes:
    return json.dumps(["solution", "u", "p", "s", str(upvotes)]).encode()


def test_single_file_source_allows_appends_and_rejects_truncation(spark, tmp_path):
    def run_stream(row_count: int) -> list[tuple]:
        input_path = tmp_path / "practice_submissions.parquet"
        write_rows(input_path, "practice_submissions", [{"language": "C"}] * row_count)
        stats_df = live.stream_practice_stats(spark, str(tmp_path), f"{tmp_path}/out")
        return collect_rows(stats_df.select("submissions"))

    assert run_stream(6) == [(6,)]
    assert len(list(tmp_path.glob("out/checkpoints/main/commits/[0-9]"))) == 3
    assert run_stream(10) == [(10,)]
    with pytest.raises(ValueError, match="no longer has all rows"):
        run_stream(9)


def test_batch_size_counts_files_across_topic_partitions(spark, tmp_path):
    for index in range(15):
        write_rows(
            tmp_path / f"in/topic={index % 3}/{index}.parquet", "topic_messages", []
        )
    feed = prepare_feed(spark, f"{tmp_path}/in", MESSAGES, f"{tmp_path}/pieces")
    assert feed == (f"{tmp_path}/in", 5)
