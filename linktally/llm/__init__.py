"""Text preprocessing for language model training: filtering, deduplication, decontamination and packing.

Nothing else in the library imports this package. Its operators take DataFrames and read only the columns listed
in their docstrings, so other columns may have any name. Filter operators preserve the input schema.
"""
