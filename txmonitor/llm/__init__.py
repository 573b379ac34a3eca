"""Preparation of training text: deduplication, scoring, labelling, mixing and tokenising of document tables."""
