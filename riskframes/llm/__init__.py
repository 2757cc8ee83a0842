"""Preparation of text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames;
``jobs`` runs them over the tables of a data folder. Operators read only the
columns they name, so extra columns of any name never disturb them.
"""
