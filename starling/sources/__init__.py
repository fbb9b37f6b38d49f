"""Readers for the raw tables and text files, and writers for tables and text reports."""
