"""Readers for tables and topics, and the decoders that turn raw messages into typed rows."""
