"""logweave: web-log, device-activation, message and text analytics on Spark.

The package is organised the way a Spark job is put together:

- ``sources``   read raw inputs (text lines, XML files, Kafka records, stored tables)
- ``functions`` Column expressions for the raw formats (splitting, JSON, dates, XML)
- ``operators`` reusable DataFrame -> DataFrame steps (filters, counts, top-k, upserts)
- ``plans``     the batch jobs, one module per data domain
- ``streaming`` micro-batch runners, sinks and the streaming jobs

Every job is a function of ``(spark, folder)`` or of DataFrames, returns a
DataFrame and leaves planning to Catalyst.
"""

__all__ = ["session"]
