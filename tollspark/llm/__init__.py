"""Corpus preparation jobs for text collections: filtering, deduplication,
decontamination, classification, token counts, licences, fixity and mixing.

Each module holds one operator with its general interface; ``jobs`` applies
them to the tables of a folder. Nothing outside this package uses it.
"""
