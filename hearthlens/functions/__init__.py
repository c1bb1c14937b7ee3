"""Spark SQL expressions: general building blocks and the survey's feature definitions."""
