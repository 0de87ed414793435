"""Reading and writing warehouse tables: raw CSV and Parquet scans, snapshots, month partitions, the load log."""
