"""Preparation of training text: cleaning, de-duplication, scoring and packing."""
