"""Readers and writers for campaign data and artifacts."""
