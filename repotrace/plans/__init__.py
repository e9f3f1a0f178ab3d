"""The data products, each a function from DataFrames to a DataFrame.

Each module also offers ``run_*`` functions taking ``(spark, folder)``: they read the raw
extracts from ``folder`` and return the product over the whole input.
"""
