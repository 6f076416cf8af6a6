"""Tests for the corpus operators. All texts and vectors in this package are synthetic."""
