"""Readers that turn raw tables of lines, documents and archives into rows."""
