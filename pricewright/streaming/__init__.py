"""Structured Streaming jobs that incrementally maintain tables from dump lines, updates and quotes.

Each job takes a streaming DataFrame and an output folder for its tables and checkpoints. It
processes all available data and returns its result table. Rerunning with the same folder resumes
from the checkpoint without losing or duplicating rows.
"""
