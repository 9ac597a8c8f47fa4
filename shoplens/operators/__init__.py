"""DataFrame operators: filters, rankings, aggregates, security, validation and more.

Each operator takes DataFrames and plain parameters and returns a lazy DataFrame;
nothing is collected to the driver.
"""
