"""Text preprocessing for language-model training: filtering, deduplication, mixing and output formats.

Each operator reads only the columns listed in its docstring. Other columns may have any name, and
filters pass them through unchanged. Empty input produces an empty result with the usual schema.
"""
