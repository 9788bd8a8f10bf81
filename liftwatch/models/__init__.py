"""Nearest-neighbour models, training, scoring and clustering."""
