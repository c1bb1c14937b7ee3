"""Histogram-based classification trees, random forests and boosted trees, trained on binned features."""
