"""Business constants used as default job arguments."""

from datetime import date

# Fallback VND-per-USD rates: for when no lookup returns a rate, and when the bank page omits USD.
DEFAULT_RATE = 26000.0
PAGE_DEFAULT_RATE = 24000.0

# Payments strictly above this VND amount count as large.
BIG_AMOUNT_VND = 5_000_000.0

# A user is high-volume with at least this many payments in this many consecutive days.
HIGH_VOLUME_COUNT = 5
HIGH_VOLUME_DAYS = 7

# Cumulative reports start on REPORT_START; the named queries report up to PROCESS_DATE.
REPORT_START = date(2002, 9, 1)
PROCESS_DATE = date(2003, 12, 31)

# Catalog database that exposes the report views to BI tools.
REPORT_DATABASE = "credit_card_analytics"
