"""Jobs that read inputs, apply business rules and write results.

Each job commits all of its tables to the store atomically and is idempotent. An interrupted job
changes nothing and can be restarted, and rerunning a completed job creates no duplicates.
"""
