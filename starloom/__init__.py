"""starloom: a PySpark engine for building and querying a retail star schema.

The package turns normalized operational extracts (products, customers,
employees, stores, orders, order lines and stock movements) into a
dimensional warehouse: a generated calendar, type-2 slowly changing
dimensions, exact-decimal sales facts, daily inventory facts, reports,
data-quality checks and table upkeep jobs.  Every job is a declarative
DataFrame plan so that Catalyst can prune, push down and choose joins.

Layout:

* ``sources``    - declared source schemas, typed reads, defaults, staging.
* ``functions``  - column expressions (calendar parts, money, names).
* ``operators``  - reusable DataFrame operators (keys, SCD2, joins, checks).
* ``plans``      - the warehouse jobs and reports built from the operators.
* ``streaming``  - Structured Streaming variants of the loads.
"""

__all__ = ["session"]
