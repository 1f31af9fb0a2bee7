"""tarmac: Spark-native ingestion of fixed-width ticket feeds and offset-tracked message logs.

The package turns raw landing files (header, detail and trailer records) into typed
Parquet tables with per-file lineage, reports on their quality and content, and archives
offset ranges of a message log as compressed text while keeping an offset ledger.
Every operator is a DataFrame-to-DataFrame function built from Spark's own expressions.
"""

__version__ = "0.1.0"
