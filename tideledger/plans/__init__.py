"""End-to-end warehouse pipelines: full, quality-gated, incremental and restartable."""
