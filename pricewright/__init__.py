"""Spark jobs that train and evaluate price models from raw trading-card dumps.

``functions``, ``operators``, ``sources`` and ``ml`` work on any table and take column names as
arguments. ``cards`` holds the card domain logic, and ``plans`` and ``streaming`` combine both
layers into jobs.
"""
