"""Default values for job parameters."""

from datetime import datetime

# Default audit timestamp. It is fixed so that reruns produce identical rows; scheduled runs
# pass their own run time.
AUDIT_TIME = datetime(2024, 4, 8)

# The country whose price portals are crawled.
HOME_COUNTRY = "MEX"

HOME_CURRENCIES = ("COP", "BRL", "PEN", "MXN")
USD_CURRENCY = "USD"

# A country's official exchange-rate publisher.
OFFICIAL_SOURCE = "official"

# Manually maintained sources, whose versions must never be closed by a merge.
PROTECTED_SOURCES = ("in-house",)
