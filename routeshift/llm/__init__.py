"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Unless an operator documents otherwise:

- it returns one row per input row, so duplicates are preserved and empty input gives an empty result;
- null text is treated as an empty string, and invalid UTF-8 bytes are treated as U+FFFD;
- each text is processed in full, so a task's memory use is proportional to its longest text;
- ``keep`` lists the input columns to pass through. Other columns are ignored regardless of their names, and a
  result column replaces a passthrough column of the same name.
"""
