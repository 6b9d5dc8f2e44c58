"""Near-duplicate document detection based on word n-gram similarity."""

from tablelearn.llm.near_duplicates.join import drop_near_duplicates, jaccard_join
from tablelearn.llm.near_duplicates.minhash import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "jaccard_join"]
