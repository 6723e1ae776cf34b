"""Reusable column expressions."""

__all__ = []
