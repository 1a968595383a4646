"""Small, single-purpose extracts that also serve as templates for custom jobs."""
