"""Text corpus preprocessing for language model training.

Nothing else in the package imports this subpackage. Its operators take DataFrames; ``queries`` applies
each of them to a directory of tables.
"""
