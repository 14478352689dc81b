"""Structured Streaming versions of the counts, copies and loads.

Every job reads arriving legs (or landed CSV files) as a stream, keeps its
progress and state in a checkpoint folder, and keeps a result table up to
date after each micro-batch.  Results are written idempotently per batch id,
so a batch replayed after a crash replaces its own output instead of adding
to it; stopping and restarting at any point leaves the final result unchanged.
"""
