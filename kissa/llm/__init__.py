"""Preparation of text for training language models: filters, de-duplication, tokens, scores."""
