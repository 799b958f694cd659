"""civicload: load, clean, deduplicate and merge consumer-complaint and
zip-code demographic data as Spark DataFrame jobs.

Subpackages:

* ``functions`` - column expressions (typing, missing-value tokens, dates,
  nested paths, text folding).
* ``operators`` - generic DataFrame operators (projection, dedup, joins,
  constraints) that know no domain column names.
* ``sources`` - readers for landed files and writers for published tables.
* ``plans`` - the domain pipelines and reports built from the operators.
* ``streaming`` - Structured Streaming variants of the loads.
* ``jobs`` - one entry point per job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
