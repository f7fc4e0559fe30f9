"""Preparation of training text: filtering, deduplication, mixing and tokenization."""
