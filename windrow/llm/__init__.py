"""Text corpus preparation for LLM training: deduplication, filtering, counting and mixing.

Nothing else in the library depends on this package. ``documents`` defines the edge-case handling
shared by all operators, and ``queries`` applies the operators to stored tables.
"""
