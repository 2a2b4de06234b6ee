"""Readers and writers: stored tables, landed provider files, published
documents and provider stat tables."""
