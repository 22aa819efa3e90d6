"""Column logic shared by the jobs.

Most functions take and return Spark SQL expression strings. Defining a table with hundreds of
attributes then takes one JVM call per column rather than one per operator.
"""
