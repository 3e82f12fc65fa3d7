"""Text corpus preparation for LLM training: filtering, deduplication, mixing, tokenization, sharding and archiving.

The operators share these conventions:

* They take a DataFrame and the names of the input columns. Null text is treated as an empty string.
* Operators that *add* columns preserve all rows and other columns, and overwrite any input column of the same name.
* Operators that *filter* rows return exactly the input columns, regardless of their names.
* Empty input produces an empty DataFrame with the usual output columns.

The rest of the library does not depend on this package.
"""
