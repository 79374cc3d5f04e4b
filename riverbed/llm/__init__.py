"""Operators for preparing language-model training data from a corpus of documents.

Each module holds one operator; ``queries`` applies them to the tables of a data folder, and
``corpus_pipeline.py`` at the top of the repository chains five of them.  Nothing else in
riverbed imports this subpackage.
"""
