"""Main-text extraction from web pages."""

from tablelearn.llm.extraction.extract import (
    extract_main_text,
    fit_weights,
    self_labelled,
)

__all__ = ["extract_main_text", "fit_weights", "self_labelled"]
