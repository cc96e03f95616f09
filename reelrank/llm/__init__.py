"""Operators for preparing language-model training data at scale.

Each module holds one operator on a table of texts: filtering, removing
near copies, mixing, tokenising, scoring and so on. Nothing else in the
library depends on this subpackage.
"""
