"""Operators for preparing text corpora for language-model training.

Each module holds one operator: a function from DataFrame to DataFrame that
works on whole texts, whatever their length. ``jobs`` applies them to the
corpus tables with production parameters.
"""
