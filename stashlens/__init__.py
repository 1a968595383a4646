"""Analytics for savings and investment accounts, built on PySpark DataFrames.

Every analysis comes in two forms: a DataFrame transformation, and a job named
``run_<analysis>(spark, data_dir, ...)`` that reads the source tables and calls it.
"""

__version__ = "0.1.0"
