"""tessera: batch and streaming analytics jobs expressed as Spark DataFrame plans.

The library is a set of plain functions from DataFrames to DataFrames:

* ``tessera.sources``   parse raw inputs (web logs, probe lines, broker messages, rule files)
                        and read or write datasets in text, CSV, JSON, Parquet, sequence-file and JDBC form.
* ``tessera.functions`` column expressions shared by the jobs (word splitting, IPv4 numbers, digests, times).
* ``tessera.operators`` relational, ranking, range, geo, graph, keyed-table, flash-sale, text and search operators.
* ``tessera.streaming`` Structured Streaming jobs with checkpointed state and replay-safe sinks.
* ``tessera.plans``     named jobs that bind the operators to concrete tables; each takes
                        ``(spark, data_dir)`` and returns a DataFrame, and most also have a
                        ``run_*`` entry point that reads an input folder and writes an output folder.
"""

__version__ = "0.1.0"
