"""The four main reports, and the daily job that publishes them together."""

from stashlens.customers.frequency import transaction_frequency
from stashlens.customers.holdings import high_value_customers
from stashlens.customers.value import customer_lifetime_value
from stashlens.plans.inactivity import inactive_plans

__all__ = [
    "customer_lifetime_value",
    "high_value_customers",
    "inactive_plans",
    "transaction_frequency",
]
