"""DataFrame transformations.

``keys`` lists the columns that identify a series, and a daily DataFrame has one row per series and ``day``.
Facts are aggregated to daily grain before any window function runs, so window partition size is bounded by
the number of days, regardless of how many fact rows a series has.
"""
