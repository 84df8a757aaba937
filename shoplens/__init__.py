"""shoplens: customer-data quality and e-commerce analytics on Apache Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
own column expressions, so plans stay inside Catalyst and whole-stage codegen
and compose with ``DataFrame.transform``.  Subpackages:

- ``functions``: column expressions shared by cleaning, validation and profiling
  (missing-value tokens, Unicode white space, strict date parsing, phones, emails).
- ``sources``: table readers and the CSV reader and writer.
- ``operators``: reusable relational building blocks (current order state,
  order lines, top-1 per key, global numbering, connected components).
- ``plans``: the business questions, one function per question.
- ``streaming``: incremental jobs over landed files and change feeds.
- ``jobs``: each question as a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
