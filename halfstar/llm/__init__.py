"""Text corpus preparation for training: filter, deduplicate, count, format, pack and store.

``jobs`` applies each operator to the tables in a data directory. The operators take and return
DataFrames or Columns. No other part of the library depends on this package.
"""
