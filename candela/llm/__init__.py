"""Operators that turn a corpus of raw documents into language-model training
data: filtering, deduplication, mixing, packing and the measures around them."""
