"""Operators for preparing LLM training data from a web crawl. The rest of the library does not depend on them."""
