"""Operators that turn crawled pages, documents, embeddings and chats into training data.

Nothing else in the library imports this package. Its functions are pickled by value and shipped
with the tasks that call them, so executors need only the third-party packages of the `llm` extra.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
