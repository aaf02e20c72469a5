"""Registry of all built-in queries, keyed by name."""

import inspect

from citeloom.queries import (
    authors,
    catalog,
    citations,
    corpus,
    feeds,
    files,
    learning,
    streams,
)

QUERIES = {
    name: query
    for module in (authors, catalog, citations, corpus, feeds, files, learning, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
