"""Runnable jobs: each reads the tables of one deployment and returns a report."""
