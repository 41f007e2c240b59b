"""clientela: customer analytics and tabular machine learning on Spark.

The package turns raw order, customer, document, rental and selection-result
exports into clean tables, per-customer features, trained Spark ML models,
scored rankings and report tables.  Every operator is a plain function from
DataFrame (or Column) to DataFrame (or Column), so jobs compose with
``DataFrame.transform`` and run unchanged from a laptop to a cluster.

Sub-packages:

* ``functions``  - Column -> Column parsers and formatters (dates, money, phones).
* ``sources``    - readers and writers for the landed exports and stage tables.
* ``operators``  - table operators: cleaning, versioning, ranking, profiling,
  evaluation, feature preparation, linear algebra on long tables.
* ``plans``      - the end-to-end jobs built from the operators.
* ``streaming``  - Structured Streaming versions of the feed jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
