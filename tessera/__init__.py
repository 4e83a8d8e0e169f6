"""tessera: text, record, cell-table and stream processing on Spark.

The package is a set of plain functions from DataFrame to DataFrame, built from
native Spark SQL expressions so that the same logic runs in batch jobs and in
Structured Streaming queries:

* ``functions``  column expressions: tokenisers, field splitting, digit masks,
  byte shifts, binary escapes, time conversions, composite row keys.
* ``operators``  table-level operators: word counts, line matching, ordered
  numbering, per-key sums, newest-wins cell upserts, bulk import.
* ``sources``    readers and writers: text files with byte offsets, dated
  folders, delimited and JSON person records, Parquet, catalog tables, JDBC.
* ``streaming``  stream sources, per-batch and running aggregations, sinks.
* ``plans``      complete jobs that read named tables from a folder and return
  their result as a DataFrame.
"""

__version__ = "0.1.0"
