"""Readers for input tables and files, and storage for results and models."""
