"""Readers of the raw inputs and writers of the published outputs."""
