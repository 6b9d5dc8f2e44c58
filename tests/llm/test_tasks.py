"""Tests for Python worker memory retention between tasks."""

import mmap
from pathlib import Path

from tablelearn.llm.tasks import map_partitions


def get_rss_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_completed_task_releases_freed_memory_to_os(spark, monkeypatch):
    retained_chunks = []

    def allocate_memory(batches):
        chunks = [b"x" * 50_000 for _ in range(4_000)]
        retained_chunks.extend(chunks[::-20])
        yield [[get_rss_bytes()]]

    df = spark.range(1)
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda self, func, schema: list(func(iter(())))
    )
    (batch,) = map_partitions(df, allocate_memory, "peak long")
    assert get_rss_bytes() < batch["peak"][0].as_py() - 100_000_000
