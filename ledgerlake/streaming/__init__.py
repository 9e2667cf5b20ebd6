"""Incremental jobs: keyed result tables kept current as records arrive."""
