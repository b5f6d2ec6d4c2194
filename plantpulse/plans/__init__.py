"""Jobs: each composes operators over the stored tables for one purpose.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
tables, and returns a DataFrame.
"""
