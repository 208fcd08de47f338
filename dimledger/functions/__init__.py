"""Shared column expressions and schema helpers."""
