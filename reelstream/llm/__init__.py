"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames and works on whole texts: token
files, near-duplicate groups, a quality classifier and quality rules, personal
data, chat formatting, sharding, repeated passages, benchmark overlap and
source mixing. Each module names its method and states what happens to nulls,
empty texts and repeated rows.
"""
