"""Text corpus and embedding preprocessing for language model training. Not imported by the rest of the library.

Every operator takes and returns DataFrames. Unless documented otherwise, null text is treated as an
empty string, each input row produces one output row (including duplicates and rows without an ID), empty
input produces empty output, and output columns overwrite input columns of the same name.
"""

from trunkwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)
