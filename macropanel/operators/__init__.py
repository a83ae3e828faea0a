"""DataFrame transformations.

Analyses that accept ``by`` run per group of those columns, all in a single query plan. Their
parameters may then be column expressions that depend on ``by``, allowing per-group settings.
"""
