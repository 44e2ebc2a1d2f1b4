"""Runnable queries: each function takes a SparkSession and the folder holding the
stored tables (one ``NAME.parquet`` each) and returns a DataFrame.

``requests`` covers the typed click archive (``redirects``), ``lines`` the raw
click lines (``click_lines``), ``stored`` the result tables written by the
streaming jobs.
"""
