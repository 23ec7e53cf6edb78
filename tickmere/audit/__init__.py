"""Warehouse-wide audits based on a catalog export and a storage listing.

The inputs are six tables: ``lake_tables``, ``table_snapshots``, ``table_history``,
``manifest_entries``, ``metadata_files`` and ``storage_objects``. Each audit covers all tables in
one Spark job, and none requires a table's history to fit in a single task.
"""
