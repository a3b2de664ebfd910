"""Main text extraction, based on Kohlschütter et al., "Boilerplate Detection using Shallow Text Features" (2010).

Each web page is flattened into text blocks. A decision tree keeps or drops each block based on its own and its
neighbours' word counts and link densities, its enclosing markup, and whether it is grouped with most of the page's prose.
"""

from borrowdesk.llm.main_text.classifier import (
    extract_main_text,
    fit_block_tree,
    sample_pages,
)

__all__ = ["extract_main_text", "fit_block_tree", "sample_pages"]
