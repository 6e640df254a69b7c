"""Text preprocessing for language-model training: filtering, scoring, tokenization and packing.

The operators take DataFrames and process texts of any length without truncation. Output columns
overwrite existing columns of the same name. Empty input produces empty output.
"""

from quotemill.session import register_module_by_value

register_module_by_value(__name__)
