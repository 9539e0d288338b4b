"""Trip-record analytics on Spark.

Monthly taxi-trip feeds are typed, cleansed, keyed, de-duplicated and loaded
into a partitioned star schema; declarative quality checks and reports run
over the result. Every step is a DataFrame transformation, so Catalyst plans
the whole job and the work scales with the cluster.
"""

__version__ = "0.1.0"
