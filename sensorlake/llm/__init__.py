"""Operators for preparing language-model training text: near-duplicate and
repeat removal, decontamination, quality, language and toxicity models, token
files and packing. Each takes a DataFrame of documents; `queries` applies them to
a folder of tables."""
