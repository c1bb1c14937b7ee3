"""Nearest-neighbour search, and the classifier and class rebalancing built on it."""
