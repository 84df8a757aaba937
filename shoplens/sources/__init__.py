"""Table access: Parquet tables, headed CSV in and out, typed loaders."""
