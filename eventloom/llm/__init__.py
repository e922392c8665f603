"""Text and vector operators for preparing training corpora.

Each module holds one operator over a DataFrame; ``queries`` applies them to stored
tables. Nothing else in the package imports this subpackage.
"""
