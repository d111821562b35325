"""Readers and writers for raw text files, staged quarters, result files and keyed tables."""
