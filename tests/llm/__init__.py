"""Tests for the corpus operators. All text generated by these tests is synthetic."""
