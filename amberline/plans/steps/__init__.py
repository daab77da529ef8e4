"""Individual report pipeline steps, each exposed as a standalone job over a full table.

Use them to trace an unexpected report value to the step that produced it, or to feed downstream tools.
"""
