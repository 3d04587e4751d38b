"""Readers for the tables, files and topics the jobs consume."""
