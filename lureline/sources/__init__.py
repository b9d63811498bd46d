"""Readers and writers for input tables, mail folders, the clean corpus and saved models."""
