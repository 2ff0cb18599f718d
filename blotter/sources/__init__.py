"""Readers with declared schemas, payload decoding and idempotent sinks."""
