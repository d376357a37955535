"""Preparation of text corpora for language-model training: fingerprints, archives, extraction,
deduplication, quality, mixing and token files, each as a Spark job over a table of documents."""
