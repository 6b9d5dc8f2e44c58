"""Document tokenisation and sequence packing to reduce padding in training data."""

from tablelearn.llm.packing.pieces import cut_into_pieces
from tablelearn.llm.packing.sequences import assemble_sequences, pack_pieces

__all__ = ["assemble_sequences", "cut_into_pieces", "pack_pieces"]
