"""Jobs and reports, one package per domain.

In each package, `queries.py` runs them against a directory of input tables, and the `.sql` files
provide equivalent reference queries for the tests.
"""
