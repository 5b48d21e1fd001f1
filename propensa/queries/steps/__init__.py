"""Individual steps of the monthly workflow as standalone queries.

Use these to debug unexpected job output by running one filter, join, aggregation or conversion in
isolation. They also serve as minimal usage examples for the library's components.
"""
