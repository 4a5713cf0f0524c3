"""Readers, writers and workspace directories for job tables."""
