"""Preparation of text corpora for language-model training: filtering, deduplication,
decontamination, pseudonymisation and tokenisation as Spark jobs.

The rest of the library never imports this subpackage.
"""
