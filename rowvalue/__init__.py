"""rowvalue: pick the rows of a large table that a query workload values most.

Given a relation of numeric rows and a log of equality queries, the library
scores every row by popularity (how many distinct queries return it) and by
dissimilarity (mean distance to the other rows), keeps the best rows under a
budget, and evaluates saved selections.  Every operator is a function from
Spark DataFrames to a Spark DataFrame.

Subpackages:

- ``sources``    declared schemas, readers and writers of the tables and files
- ``functions``  column expressions: clause parsing, distances, seeded hashing
- ``operators``  the relational building blocks (workload, features, distance,
                 selection, evaluation, approximation)
- ``plans``      named end-to-end jobs that read tables by path and write results
- ``streaming``  Structured Streaming versions of the workload jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
