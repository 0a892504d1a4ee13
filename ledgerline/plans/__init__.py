"""Runnable jobs: each reads tables from a root folder and returns a DataFrame."""
