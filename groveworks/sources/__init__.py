"""Schema definitions, readers and idempotent writers."""
