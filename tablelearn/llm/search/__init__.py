"""Exact BM25 search over a sharded inverted index."""

from tablelearn.llm.search.index import SearchIndex
from tablelearn.llm.search.ranking import search
from tablelearn.llm.search.wand import BM25

__all__ = ["BM25", "SearchIndex", "search"]
