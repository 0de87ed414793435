"""Composable ``DataFrame -> DataFrame`` operators for validated, incremental, idempotent loading."""
