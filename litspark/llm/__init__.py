"""Operators that prepare text corpora for language-model training.

Each module holds one operator over data frames; :mod:`litspark.llm.queries` applies
them to the tables of a folder.
"""

from litspark.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)  # covers the modules below: executors need no copy of the package
