"""The jobs: bronze loads, the silver star schema, gold marts and reports."""
