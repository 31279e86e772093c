"""Business parameters defined by finance, used as the default values of job parameters."""

from datetime import date, datetime
from decimal import Decimal

from tallyhouse.functions.dates import Calendar

REPORTING_CALENDAR = Calendar(date(2024, 1, 1), date(2025, 12, 31))

# Effective timestamp of the initial load of the customer file into the customer history.
FIRST_LOAD_AT = datetime(2024, 1, 1)

# Monthly price of the only membership plan.
PLAN_PRICE = Decimal("5.99")

# Days after an order within which its claims are expected.
CLAIM_WINDOW_DAYS = 45

# Days after a first purchase within which a signup counts toward the attach rate.
ATTACH_WINDOW_DAYS = 30

# Length of one membership billing period.
TENURE_STEP_DAYS = 30

# Calendar months of the holiday season.
PEAK_MONTHS = (11, 12)
