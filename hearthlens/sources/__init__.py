"""Readers and writers for survey tables, CSV deliveries, reports and feature tables."""
