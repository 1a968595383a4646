"""Analyses of savings and investment plans: funding, inactivity, balances and history."""
