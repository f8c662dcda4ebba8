"""Preparation of language-model training data: cleaning, de-duplication, scoring,
mixing, tokenisation, archiving and vector search over document tables."""
