"""Text preparation for LLM training: filtering, deduplication, redaction, packing and search.

Operators take and return DataFrames. Unless documented otherwise, each operator

* returns one row per input row, including duplicates, so empty input produces empty output;
* treats null text as an empty string, and never truncates long text;
* decodes invalid UTF-8 bytes as U+FFFD when processing text in Python;
* passes other columns through, overwriting any with the same name as an output column.

Nothing else in the library depends on this package.
"""
