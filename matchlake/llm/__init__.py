"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and, at its
end, the job that applies it to a folder's ``documents`` or ``pages`` table.
"""
