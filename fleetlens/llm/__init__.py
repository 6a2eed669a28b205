"""Operators that prepare text for training language models.

Deduplication of lines and documents, language identification, benchmark
decontamination, licence scans, fingerprints, token counts, mixing by target
weights, chat formatting and a binary token format. Each module holds one
operator; ``queries`` applies them to the tables of a folder.
"""
