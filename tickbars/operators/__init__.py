"""Reusable DataFrame operators: bars, rollups, buckets, series shaping."""
