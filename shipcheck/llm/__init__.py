"""Operators for preparing language-model training data.

Each module holds one operator, which takes DataFrames and returns one, and the
job that applies it to the tables of a folder.  ``textarrays`` and ``blocks``
hold what several operators share.

Documents may have any columns.  An operator reads only the id and the text,
whose names are parameters, and treats a null text as empty.
"""
