"""Structured Streaming jobs: continuous ingestion into staging and streaming aggregates.

Every query keeps its progress and state under a checkpoint location, and
every sink is idempotent per micro-batch, so a query stopped at any point and
restarted from its checkpoint ends with the same tables, with nothing lost or
applied twice.
"""
