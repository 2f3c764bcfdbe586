"""Preparing text corpora for language-model training: counting and encoding
tokens, removing near and partial copies, classifying and mixing documents."""
