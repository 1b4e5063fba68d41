"""Readers and writers: tables, split files, the message log, models and predictions."""
