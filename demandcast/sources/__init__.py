"""Readers and writers: declared-schema scans and the files the jobs produce."""
