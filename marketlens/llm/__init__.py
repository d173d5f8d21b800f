"""Preparing training text: duplicate removal, decontamination, quality,
language, personal data, mixing, sharding and token files."""
