"""Incrementally maintained tables. Applying a batch is idempotent."""
