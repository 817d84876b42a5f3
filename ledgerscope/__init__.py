"""ledgerscope: weekly concentration and transaction-graph analytics for account-based ledgers, on Spark.

Layers:

* ``sources``   — declared schemas, readers and writers of the exported tables, resumable outputs.
* ``functions`` — column expressions (timestamp parsing, ISO week periods, special functions).
* ``operators`` — composable ``DataFrame -> DataFrame`` transformations that handle all weeks in one plan.
* ``plans``     — named jobs that read the exported tables from a folder and compose operators.
* ``streaming`` — Structured Streaming jobs over landed live feeds.
"""

__version__ = "0.1.0"
