"""Continuous versions of the cleaning, claims-state, churn, bureau and landing jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped query restarts
where it left off without losing or repeating input, and writes through a sink that is
idempotent per micro-batch, so a replayed batch rewrites the same output.
"""
