"""Text preprocessing for language-model training: extraction, filtering, deduplication, tokenization and packing.

Operators take and return DataFrames. Unless documented otherwise, an operator preserves all input
rows and columns and adds its output columns, overwriting any input columns of the same name.
"""
