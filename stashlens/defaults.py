"""Default business parameters, used unless overridden by the caller."""

from decimal import Decimal

# Amounts are stored in minor currency units.
MINOR_PER_MAJOR = 100

# Minimum transactions per active month for the high and medium frequency tiers.
HIGH_RATE = 10
MEDIUM_RATE = 3

# A plan is inactive once it has had no inflow for more than this many days.
IDLE_DAYS = 365

# Lifetime value parameters: profit per unit deposited and projection horizon in months.
MARGIN = Decimal("0.001")
HORIZON_MONTHS = 12

# Monthly discount factor for models that discount future profit to present value.
MONTHLY_DISCOUNT = 0.99
