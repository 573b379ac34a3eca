"""txmonitor: payment-transaction monitoring on Apache Spark.

The package cleans and audits payment logs, runs anti-money-laundering
monitoring queries, trains and applies fraud models, blends model output into
tiered risk scores, tunes the alert threshold by expected cost and publishes a
reporting star schema. Every operator is a ``DataFrame -> DataFrame`` function
built from Spark SQL expressions, so Catalyst plans and distributes the work.

Layout:

- ``sources``   readers and writers for payment tables, score logs and landed CSV files
- ``functions`` reusable column expressions and distributed statistics helpers
- ``operators`` cleaning, monitoring, profiling, modelling, scoring, evaluation,
  tuning and star-schema operators
- ``plans``     end-to-end jobs that read tables from a folder and run operators,
  reusing materialised intermediate tables
- ``streaming`` incremental loading and continuous alerting with Structured Streaming
"""

__version__ = "0.1.0"
