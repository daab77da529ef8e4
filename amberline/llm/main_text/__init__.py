"""Main text extraction for web pages.

``dom`` builds a tree of blocks, ``features`` computes node features, ``boosting`` trains a model to score the nodes,
and ``extraction`` combines these into Spark jobs. ``layouts`` generates synthetic labelled pages for use when no
training data is available.
"""
