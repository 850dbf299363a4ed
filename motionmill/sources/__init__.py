"""Readers and writers for raw device files, epoch files and stored tables."""
