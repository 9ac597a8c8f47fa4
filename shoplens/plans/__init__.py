"""End-to-end jobs: import runs, aggregate refreshes, exports and the named job catalogue."""
