"""cohortlens: cohort-wise preparation and evaluation of binary risk predictions on Spark.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so that all cohorts of a table are handled in one plan.
"""

__version__ = "0.1.0"
