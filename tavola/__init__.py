"""Purchase, loyalty and delivery analytics on Apache Spark.

The library turns raw restaurant and pizza-delivery tables into typed DataFrames and answers the
questions a food business asks of them: what customers spend and like, how they behave around a
loyalty enrolment, how busy the kitchen is, how fast couriers are, which ingredients are used and
what orders earn.

Layout:

* ``tavola.sources``   - declared schemas, source readers and the table store used by write jobs
* ``tavola.functions`` - column expressions that clean and interpret dirty text and times
* ``tavola.operators`` - reusable relational building blocks (first row per key, top-k, ...)
* ``tavola.plans``     - the analyses and table jobs, one module per business area
* ``tavola.streaming`` - Structured Streaming versions of the jobs that run continuously

Every analysis is a function from DataFrames to a DataFrame built from Spark's own expressions, so
Catalyst plans it and the same code runs on a laptop fixture or a cluster.
"""

__version__ = "0.1.0"
