"""The outbound feed: ten sorted ledger extracts, available as full, incremental or paginated reads.

The first column of every extract is `position`, the row number in its sort order. `since` filters
to rows changed at or after a cursor. `page` and `page_size` select one page; omit them for all rows.
"""
