"""The store's tables, defined as pure DataFrame transformations.

The two model families intentionally use different semantics. The lake (``cleaning``, ``sessions``, ``gold``)
deduplicates rows and counts only completed orders. The marts (``staging``, ``marts``, ``dimensions``) keep
every row, rely on data quality tests to catch bad records, and store monetary values as decimals.
"""
