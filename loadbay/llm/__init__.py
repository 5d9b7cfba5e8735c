"""Preparing text corpora for language-model training.

Operators take and return DataFrames and keep working when one source,
language, word or group of copies holds a large share of all rows. Work on
whole texts runs in Arrow batches inside Spark's tasks (:mod:`.words` turns a
batch of texts into arrays of word hashes); everything that has to meet across
documents goes through Spark's joins and aggregates.
"""
