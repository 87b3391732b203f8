"""quire: corpus and passenger statistics as composable Spark DataFrame jobs.

The package turns raw corpus lines into typed tokens and computes token
frequencies, windowed pair counts, co-occurrence stripes, exact-count and
top-k reports and their growth as a corpus gains shards.  For passenger
tables it provides null-imputed medians, above-median filters, group means
and a few models.  Every operator is a ``DataFrame -> DataFrame`` function
that stays lazy and leaves planning to Catalyst.

Sub-packages:

* ``functions`` - column expressions (token rule, text decoding, imputation)
* ``sources``   - readers, sinks and versioned tables
* ``operators`` - the DataFrame operators
* ``plans``     - jobs bound to a folder of tables, and the command line
* ``streaming`` - Structured Streaming ingest and running counts
"""

__version__ = "0.1.0"
