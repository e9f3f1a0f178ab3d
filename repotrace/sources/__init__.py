"""Readers and writers: declared schemas for the raw extracts and the file formats they use."""
