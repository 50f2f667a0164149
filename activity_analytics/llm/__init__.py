"""Operators that prepare text for training language models.

Each module holds one operator over a table of texts. All of them read whole
texts, treat a null text as documented, ignore columns they do not need, and
keep intermediate tables in the session's shared checkpoint folder.
"""
