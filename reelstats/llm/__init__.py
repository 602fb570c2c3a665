"""Preparing text for language models: identification, quality, duplicates, decontamination, mixing."""
