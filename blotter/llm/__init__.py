"""Text preprocessing for language-model training: deduplication, decontamination, filtering, mixing and archiving.

Nothing else in the library depends on this package.
"""
