"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: near duplicates, benchmark overlap, language-model
scores, sequence packing, language identification, quality outliers, boilerplate lines,
binary token storage, sharding and personal data. ``jobs`` applies them to the tables of
a folder.
"""
