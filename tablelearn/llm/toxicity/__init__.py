"""Toxicity scoring with a pair of language models."""

from tablelearn.llm.toxicity.classifier import ToxicityModel

__all__ = ["ToxicityModel"]
