"""Reusable DataFrame -> DataFrame building blocks shared by the analyses."""
