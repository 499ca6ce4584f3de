"""ledgerlake: spec-driven ingestion of nested JSON documents into validated Parquet tables on Spark.

Landing files are loaded into a raw zone with lineage, documents lacking required
fields are quarantined, the rest are flattened into warehouse tables and a
reporting mart, and an append-only run ledger makes reruns and late files safe.
"""
