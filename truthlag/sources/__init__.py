"""Readers and writers for stored tables, message topics, dataset files and the batch ledger."""
