"""DataFrame transformations that do not depend on table names or the current time.

Keys may be heavily skewed, with up to a third of all rows on one value. Operators therefore aggregate before
shuffling, join with ``joins.skew_safe_join``, and number rows with ``ordering.number_rows``. Window functions
run only over groups of bounded size, such as calendar days or a single range partition.
"""
