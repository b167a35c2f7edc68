"""Incrementally loaded tables. Loads are idempotent, so replaying one has no effect."""
