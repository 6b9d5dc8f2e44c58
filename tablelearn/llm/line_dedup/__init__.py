"""Deduplication of lines shared by many documents, such as notices and signatures."""

from tablelearn.llm.line_dedup.dedup import drop_repeated_lines
from tablelearn.llm.line_dedup.index import LineIndex

__all__ = ["LineIndex", "drop_repeated_lines"]
