"""Output tables that support keyed upserts and idempotent batch replay."""
