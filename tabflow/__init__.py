"""tabflow: labelled-table preparation, random-forest training, request scoring and
serving metrics as Spark DataFrame jobs.

Every operator is a function from DataFrame(s) to a DataFrame built from Spark SQL
expressions, MLlib estimators and Structured Streaming, so the same code runs on a
laptop in local mode and on a cluster over very large tables.
"""

__version__ = "0.1.0"
