"""footfall: batch and streaming analytics over business, visitor, review, tip and check-in records.

The library is a set of DataFrame functions built from Spark's own expressions:

* ``footfall.sources``    declared schemas, table loading, JSON Lines input and output
* ``footfall.functions``  column expressions (place names, days, sentinels)
* ``footfall.operators``  reusable relational, quality, sketch and graph operators
* ``footfall.plans``      the cleaning, staging, reporting and activity plans
* ``footfall.streaming``  Structured Streaming versions of the cleaning and counting plans
* ``footfall.jobs``       entry points of the form ``job(spark, tables_dir)``
"""

__version__ = "0.1.0"
