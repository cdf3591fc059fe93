"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, all operators follow these conventions:

- A document has an integer ``doc_id`` and a ``text``. Other columns pass through, except that an output
  column overwrites an input column of the same name.
- Null text is treated as an empty string. Text is never truncated.
- Ids and entire rows may be null or duplicated; every row is treated as a separate document.
- Empty input produces empty output.
- Randomness is derived from hashes of the data, so reruns and task retries are deterministic. Intermediate
  results are written to the cluster's shared storage and survive executor loss.
"""

from curbsignal.execution import register_pickle_by_value

register_pickle_by_value(__name__)
