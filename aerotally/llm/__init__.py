"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames; ``queries`` holds the jobs that
run them over the stored tables.
"""
