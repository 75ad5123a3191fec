"""Delivered-file decoding and ingestion, and storage of raw tables and the star."""
