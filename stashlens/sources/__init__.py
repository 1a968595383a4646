"""Read source tables and publish results so that an interrupted job cannot corrupt them."""
