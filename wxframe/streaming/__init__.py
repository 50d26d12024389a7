"""Structured Streaming jobs: continuous ingest, per-reading features and
forecast refresh.

Each job uses ``foreachBatch`` with outputs written per batch id in
overwrite mode, so a batch replayed after a restart replaces its own output
instead of adding to it; the checkpoint records which batches are done.
"""
