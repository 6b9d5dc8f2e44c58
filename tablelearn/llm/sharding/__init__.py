"""Partition a table into size-bounded shards without splitting any group."""

from tablelearn.llm.sharding.assign import assign_shards, write_shards

__all__ = ["assign_shards", "write_shards"]
