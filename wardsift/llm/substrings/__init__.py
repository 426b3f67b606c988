"""Remove long substrings that occur in an earlier document, using suffix sorting.

A *window* is a substring of the threshold length, starting at any byte. Sorting shuffles dozens
of bytes per byte of text, so `stretches` first filters out windows that cannot repeat and `pieces`
deduplicates exact copies. `doubling` sorts the rest, and `removal` deletes the duplicate ranges.
String equality is never decided by a hash alone.
"""
