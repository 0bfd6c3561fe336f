"""Readers and writers: declared-schema scans, ';' files and table folders."""
