"""Invoice intake: parse, validate and normalize JSON payloads, and assign each a verdict.

Every step before deduplication is a row-level transformation that runs in the JVM without a
shuffle. An invalid payload never raises; it produces a row with a rejection reason.
"""
