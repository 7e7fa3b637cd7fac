"""Preparation of language-model training corpora: tokens, duplicates, language, mixing and filters."""
