"""Multi-step jobs: the report suite, incremental loads, merges and ready-to-run jobs."""
