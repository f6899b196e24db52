"""Text preprocessing for LLM training: extraction, filtering, deduplication, tokenization and chat formatting.

Operators take and return DataFrames, and ``jobs`` applies them to the corpus tables. Nothing else in the library
depends on this package. Unless an operator documents otherwise:

- null text is treated as empty, and text of any length is processed without truncation;
- duplicate rows are preserved and get identical results;
- empty input produces empty output;
- other columns pass through, including nulls, and an added column overwrites an input column of the same name.
"""
