"""Structured Streaming jobs over the invoice arrival and invoice event feeds.

None of them sets a watermark: an invoice resent a year later is still a duplicate, and a status
change that arrives weeks late must still be applied. Each micro-batch is committed to the store
exactly once, under its batch id, so a stream can be stopped at any point and restarted.
"""
