"""Operators that prepare training data for language models.

Each module holds one operator over whole Spark tables; ``jobs`` applies them
to the stored tables by path.
"""
