"""Preparing text corpora for language-model training.

Operators on tables of documents, web pages and embeddings: near-duplicate
grouping, language-model scoring, personal-data spans, page text, language,
toxicity, source mixing, exact vector search, licence notices and benchmark
overlap. :mod:`epicast.llm.jobs` applies each of them to a data folder.
"""
