"""Text corpus preparation for language model training: filtering, deduplication, tokenization and sharding.

The operators share these conventions:

- They take a DataFrame and the names of its input columns, and preserve every row, including duplicates,
  unless their name indicates that they drop rows.
- Results are added as columns, replacing any input column with the same name. All other input
  columns pass through, regardless of name.
- Ids may be null or duplicated. Empty input produces an empty result with the usual schema.
- Each text is loaded in full. Task memory scales with the longest text, never with the size of a group.
"""

from ledgerline.runtime import ship_module_to_executors

ship_module_to_executors(__name__)
