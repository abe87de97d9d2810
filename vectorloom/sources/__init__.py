"""Readers and writers for the raw tables, text files, CSV and stored datasets."""
