"""Lightweight models trained on the help desk's own data to complement category and count-based analysis."""
