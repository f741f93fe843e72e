"""Readers for input data and writers for the tables that jobs persist."""
