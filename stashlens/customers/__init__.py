"""Customer analytics: holdings, frequency, lifetime value, cohorts and campaigns."""
