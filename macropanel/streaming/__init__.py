"""Streaming jobs that keep materialized results up to date.

Each job owns one directory containing its checkpoint and tables. When restarted on that directory,
it resumes without losing or duplicating rows. Late data is always accepted, so no job uses a
watermark, and the final results do not depend on row order or batch boundaries.
"""
