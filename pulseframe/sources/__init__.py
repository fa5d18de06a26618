"""Readers of the recording tables and of uploaded CSV files; CSV writers."""
