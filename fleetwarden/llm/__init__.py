"""Operators that turn crawled pages and documents into training data for language models.

Documents have `doc_id` and `text` columns; pages have `page_id`, `url` and `html`. Unless an
operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- every input row produces a result, so duplicate rows produce duplicate results;
- empty input produces empty output with the usual schema;
- extra columns are ignored regardless of name. Columns listed in `keep` are passed through, unless
  an output column of the same name replaces them.

Nothing else in the library depends on this package.
"""

from fleetwarden.tasks import pickle_module_by_value

pickle_module_by_value(__name__)
