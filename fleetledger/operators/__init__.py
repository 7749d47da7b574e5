"""Operators that take and return DataFrames of fleet tables.

An operator that updates a table takes a full feed of requests and returns the table's new state. Requests for the same
key are applied in ``seq`` order, redelivered requests are deduplicated, and a request's ``ts`` is used as the current time.
"""
