"""Default dates for the built-in queries.

No transformation reads the system clock, so results are deterministic for the same tables and dates.
"""

from datetime import date, datetime

FEED_CURSOR = datetime(2024, 1, 1)
SYNC_TIMES = (datetime(2024, 1, 1), datetime(2024, 7, 1), datetime(2025, 1, 1))
REPORT_DAY = date(2025, 1, 1)
RUN_TIME = datetime(2025, 2, 1)
BACKLOG_FIRST_DAY = date(2024, 4, 1)
BACKLOG_LAST_DAY = date(2025, 1, 31)
INVOICE_TRAINING_END = datetime(2024, 10, 1)
ORDER_TRAINING_END = datetime(2024, 7, 1)
