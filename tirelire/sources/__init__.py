"""Schemas, readers, message decoding and table stores."""
