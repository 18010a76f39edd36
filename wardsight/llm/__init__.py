"""Profile, clean, deduplicate and mix a text corpus for language model training.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns; some also read ``lang``
or ``source``. Unless an operator's docstring says otherwise:

- Words are delimited by ASCII whitespace, and null text has no words.
- Invalid UTF-8 bytes are decoded as replacement characters.
- Empty input produces empty output.
- Other columns pass through, but an output column overwrites an input column of the same name.
"""
