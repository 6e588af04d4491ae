"""loanlake: Spark jobs for consumer-lending intake, loan events, call records and dashboards.

The package is a set of DataFrame -> DataFrame and Column -> Column functions built only
on Spark's built-in DataFrame and SQL API, with reading and writing kept at the edges:

* ``loanlake.functions``  column expressions (typing raw text, times, flags, rounding, JSON)
* ``loanlake.sources``    readers and writers (tables, CSV intake, topic snapshots, sinks)
* ``loanlake.operators``  the query logic, one module per data flow
* ``loanlake.plans``      whole jobs and the named reports built from the raw tables
* ``loanlake.streaming``  incremental and streaming versions of the jobs
"""

__version__ = "0.1.0"
