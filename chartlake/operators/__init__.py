"""Relational operators over cleaned chart rows (``DataFrame -> DataFrame``)."""
