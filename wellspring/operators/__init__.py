"""DataFrame operators over indicator tables.

Every operator is a function from DataFrames to a lazy DataFrame built from
built-in Spark expressions; none collects to the driver or runs Python per row.
"""
