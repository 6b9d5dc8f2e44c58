"""Text preprocessing for language model training: extraction, filtering, deduplication and packing.

Every operator treats each input row as one document, including duplicate rows, and treats null
text as an empty string. IDs are integers. Output columns overwrite input columns of the same name;
other input columns do not interfere with an operator. No code outside this package depends on it.
"""
