"""Readers for the raw inputs: stored tables, text and XML files, Kafka topics."""
