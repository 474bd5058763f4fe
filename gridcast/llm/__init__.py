"""Preparation of text corpora for language-model training: extraction,
cleaning, de-duplication, screening, formatting and packing as Spark jobs."""
