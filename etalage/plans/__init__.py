"""Runnable jobs: each takes (spark, tables_dir), reads the shop tables it
needs from that folder, runs the operators and returns the result."""
